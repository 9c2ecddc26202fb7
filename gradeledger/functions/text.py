"""Text rules: query keys, grader codes, URL encoding and decoding."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as a dynamic language's str.split() sees it: Java's
# Unicode \s plus the four information separators U+001C..U+001F.
WHITESPACE = r"(?U)[\s\x{1c}-\x{1f}]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, rf"^{WHITESPACE}+|{WHITESPACE}+$", "")


def query_key(queries: Column) -> Column:
    """Key of a watched query: its words joined by '_', case kept; '' when blank."""
    return F.coalesce(F.regexp_replace(strip_ws(queries), rf"{WHITESPACE}+", "_"), F.lit(""))


def fold_key(c: Column) -> Column:
    """Case-insensitive comparison key."""
    return F.lower(c)


def fold_accents(c: Column) -> Column:
    """Comparison key that ignores case and accents: decomposed, without combining marks, lower-cased.

    Spark has no Unicode decomposition, so this takes a vectorised Arrow
    function; call it on distinct texts.  Letters that do not decompose, such
    as ø, stay themselves.
    """

    @F.arrow_udf("string")
    def unmarked(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.utf8_normalize(texts, form="NFD"), r"\p{M}+", "")

    return F.lower(unmarked(F.lower(c)))


# Grader names with a fixed company code; every other name is upper-cased.
GRADER_CODES = {"psa": "PSA", "beckett": "BGS", "sgc": "SGC"}


def grading_company(grader: Column) -> Column:
    """Company code of a raw grader name; '' when the name is NULL."""
    lowered = F.lower(grader)
    mapped = F.when(lowered == "psa", F.lit(GRADER_CODES["psa"])) \
        .when(lowered == "beckett", F.lit(GRADER_CODES["beckett"])) \
        .when(lowered == "sgc", F.lit(GRADER_CODES["sgc"]))
    return F.coalesce(mapped, F.upper(grader), F.lit(""))


def percent_encode(c: Column) -> Column:
    """UTF-8 percent-encoding that leaves A-Z a-z 0-9 _ . - ~ / as is (space is %20)."""
    encoded = F.url_encode(c)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    return F.replace(encoded, F.lit("%2F"), F.lit("/"))


def _escape_stray_percent(c: Column) -> Column:
    return F.regexp_replace(c, r"%(?![0-9A-Fa-f]{2})", "%25")


def form_decode(c: Column) -> Column:
    """Decode a form value: '+' is a space, %XX escapes are UTF-8 bytes.

    A '%' without two hex digits stays literal; invalid UTF-8 becomes U+FFFD.
    """
    return F.try_url_decode(_escape_stray_percent(c))


def percent_decode(c: Column) -> Column:
    """Decode %XX escapes only; '+' is kept."""
    return F.try_url_decode(F.replace(_escape_stray_percent(c), F.lit("+"), F.lit("%2B")))

"""Cleaning rules for raw hit values (all built-in expressions, no UDFs).

Each function takes a variant sub-value (``json.get(hit, '$.key')``) or a
text column and returns a typed column, NULL where the value cannot be read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeledger.functions import json
from gradeledger.functions.text import strip_ws

INT_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_int(x: Column, k: Column | None = None, dtype: str = "int") -> Column:
    """Integer rule.

    JSON integers as is, JSON floats truncated toward zero, true 1 and
    false 0, text of an optional sign and digits (white space trimmed) as
    that number; anything else, or a value out of range, NULL.
    """
    k = json.kind(x) if k is None else k
    text = strip_ws(F.try_variant_get(x, "$", "string"))
    return (
        F.when(k == "number", F.try_variant_get(x, "$", dtype))
        .when(k == "boolean", F.try_variant_get(x, "$", "boolean").cast("int").cast(dtype))
        .when((k == "text") & text.rlike(INT_TEXT), text.try_cast(dtype))
    )


def to_decimal(x: Column, precision: int, scale: int, k: Column | None = None) -> Column:
    """Decimal rule: numbers or numeric text rounded half up to the scale.

    true gives 1 and false 0; '', '$5', '1,200', other text, absent, null,
    NaN and values out of range give NULL.
    """
    dtype = f"decimal({precision},{scale})"
    k = json.kind(x) if k is None else k
    text = strip_ws(F.try_variant_get(x, "$", "string"))
    return (
        F.when(k == "number", F.try_variant_get(x, "$", dtype))
        .when(k == "boolean", F.try_variant_get(x, "$", "boolean").cast("int").cast(dtype))
        .when((k == "text") & text.rlike(DECIMAL_TEXT), text.try_cast(dtype))
    )


_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"

#: Date formats of texts without a 'T', in Spark's pattern letters; the month comes first in dates with slashes.
DATE_FORMATS = ("M/d/yyyy H:mm", "M/d/yyyy", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "EEE, d MMM yyyy HH:mm:ss")

_FIELDS = {"M": "[0-9]{1,2}", "d": "[0-9]{1,2}", "H": "[0-9]{1,2}", "MM": "[0-9]{2}", "dd": "[0-9]{2}", "HH": "[0-9]{2}",
           "mm": "[0-9]{2}", "ss": "[0-9]{2}", "yyyy": "[0-9]{4}", "MMM": "[A-Z][a-z]{2}", "EEE": "(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun)"}


def _in_format(text: Column, date_format: str) -> tuple[Column, Column]:
    """Whether a text has exactly this format, and the time it gives; a leading name of a day is not compared with the date."""
    parts = re.split("([A-Za-z]+)", date_format)
    if unknown := {p for p in parts[1::2] if p not in _FIELDS}:
        raise ValueError(f"date format {date_format!r} has unknown fields: {', '.join(sorted(unknown))}")
    exact = "".join(_FIELDS[p] if k % 2 else re.escape(p) for k, p in enumerate(parts))
    without_day = re.sub(r"^EEE\W*", "", date_format)
    read = text if without_day == date_format else F.regexp_replace(text, r"^[A-Za-z]+\W*", "")
    return text.rlike(rf"^{exact}\z"), F.try_to_timestamp(read, F.lit(without_day)).cast("timestamp_ntz")


def round_to_second(ts: Column) -> Column:
    """Round a TIMESTAMP_NTZ to the nearest second, half up."""
    sec = F.date_part(F.lit("SECOND"), ts)
    frac = sec - F.floor(sec)
    adjust = F.when(frac >= F.lit(0.5), F.lit(1) - frac).otherwise(-frac)
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), adjust.cast("decimal(18,6)"))


def to_timestamp(x: Column, k: Column | None = None, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a raw sale time into wall-clock TIMESTAMP_NTZ.

    Only JSON strings are read.  Text holding an upper-case 'T' must be ISO
    8601 (offset dropped, wall clock kept); other text must match one of
    ``formats`` exactly, the first that fits.  A date without a time is
    midnight.  Rounded to the nearest second.
    """
    s = json.as_text(x, k)
    iso_local = F.regexp_replace(s, r"(Z|[+-][0-9]{2}:[0-9]{2})$", "")
    parsed = F.when(s.contains("T"), F.when(s.rlike(_ISO), iso_local.try_cast("timestamp_ntz")))
    for fits, time in (_in_format(s, date_format) for date_format in formats):
        parsed = parsed.when(fits, time)
    return round_to_second(parsed)


_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def day_text(x: Column, k: Column | None = None) -> Column:
    """Text of a JSON string date before the first upper-case 'T' (all if none)."""
    return F.substring_index(json.as_text(x, k), "T", 1)


def to_date(day: Column) -> Column:
    """Read 'YYYY-M-D' text strictly as a real calendar date, else NULL."""
    return F.when(day.rlike(_YMD), F.try_to_date(day, "yyyy-M-d"))


def flag(x: Column, default: bool, k: Column | None = None) -> Column:
    """Truthiness of a present flag, ``default`` for an absent one; never NULL."""
    return F.coalesce(json.truthy(x, k), F.lit(default))


_G_PAIR = r"^g([0-9]+)_([0-9]+)$"
_G_INT = r"^g[0-9]+$"
_G_DEC = r"^g(?U)\s*([+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$"
_PAIR = r"^([0-9]*)_([0-9]*)$"


def condition_grade(code: Column) -> Column:
    """Numeric grade of a sale's condition code (text), as DECIMAL(3,1).

    ``g8_5`` gives 8.5 (leading zeros of the fraction dropped, so ``g8_05``
    is 8.5), ``g7`` gives 7.0, ``g8.5`` and ``8.5`` give 8.5, ``8_05`` gives
    8.05 rounded to 8.1; everything else NULL.
    """
    c = F.lower(strip_ws(code))
    rest = F.substring(c, 2, 1 << 30)
    digits_only = F.regexp_replace(c, r"[._]", "").rlike(r"^[0-9]+$")
    g_pair = F.concat(
        F.regexp_extract(c, _G_PAIR, 1).try_cast("decimal(38,0)").cast("string"),
        F.lit("."),
        F.regexp_extract(c, _G_PAIR, 2).try_cast("decimal(38,0)").cast("string"),
    )
    plain_pair = F.concat(F.regexp_extract(c, _PAIR, 1), F.lit("."), F.regexp_extract(c, _PAIR, 2))
    value = (
        F.when(c.rlike(_G_PAIR), g_pair)
        .when(c.rlike(_G_INT), rest)
        .when(c.startswith("g") & ~rest.contains("_") & c.rlike(_G_DEC), F.regexp_extract(c, _G_DEC, 1))
        .when(digits_only & c.contains("_"), F.when(c.rlike(_PAIR) & ~c.contains("."), plain_pair))
        .when(digits_only & c.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), c)
    )
    return F.when(c != "", value.try_cast("decimal(3,1)"))

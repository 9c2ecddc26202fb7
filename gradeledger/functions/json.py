"""Column expressions over raw JSON held as ``VARIANT``.

Raw responses are parsed once into a variant.  A variant keeps the
difference between an absent key (SQL NULL from ``variant_get``) and an
explicit JSON null (a variant null), which the cleaning rules depend on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object (never NULL).

    Casting to a one-field struct succeeds only for objects and copies a
    single field, which is cheaper than a map or a schema of the value.
    """
    return F.coalesce(F.try_variant_get(v, "$", "struct<_probe: variant>").isNotNull(), F.lit(False))


def get(v: Column, path: str) -> Column:
    """Sub-value at ``path``: SQL NULL when absent, variant null when JSON null."""
    return F.variant_get(v, path, "variant")


def kind(x: Column) -> Column:
    """JSON kind of a variant value.

    One of ``absent`` (SQL NULL), ``null``, ``text``, ``number``, ``boolean``,
    ``array`` or ``object``.
    """
    s = F.schema_of_variant(x)
    return (
        F.when(x.isNull(), F.lit("absent"))
        .when(F.is_variant_null(x), F.lit("null"))
        .when(s == "STRING", F.lit("text"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def as_text(x: Column, k: Column | None = None) -> Column:
    """The value when it is a JSON string, else NULL."""
    is_text = (k == "text") if k is not None else (F.schema_of_variant(x) == "STRING")
    return F.when(is_text, F.try_variant_get(x, "$", "string"))


def text_or_number(x: Column, k: Column | None = None) -> Column:
    """A JSON string as is, a JSON number in its JSON form, anything else NULL."""
    k = kind(x) if k is None else k
    return (
        F.when(k == "text", F.try_variant_get(x, "$", "string"))
        .when(k == "number", F.to_json(x))
    )


def text_or_blank(x: Column, k: Column | None = None) -> Column:
    """Text column rule of the stored tables: absent gives '', JSON null stays NULL.

    Other JSON values are kept in their JSON text form.
    """
    k = kind(x) if k is None else k
    return (
        F.when(k == "absent", F.lit(""))
        .when(k == "null", F.lit(None).cast("string"))
        .when(k == "text", F.try_variant_get(x, "$", "string"))
        .otherwise(F.to_json(x))
    )


def truthy(x: Column, k: Column | None = None) -> Column:
    """Truth value of a present JSON value, as a dynamic language reads it.

    true, non-zero numbers, non-empty text (so ``"false"`` and ``"0"``) and
    non-empty arrays or objects are true; false, 0, '', empty containers and
    JSON null are false.  NULL for an absent value.
    """
    k = kind(x) if k is None else k
    return (
        F.when(k == "absent", F.lit(None).cast("boolean"))
        .when(k == "null", F.lit(False))
        .when(k == "boolean", F.try_variant_get(x, "$", "boolean"))
        .when(k == "text", F.length(F.try_variant_get(x, "$", "string")) > 0)
        .when(k == "number", F.coalesce(F.try_variant_get(x, "$", "double") != 0, F.lit(True)))
        .when(k == "array", F.size(F.try_variant_get(x, "$", "array<variant>")) > 0)
        .otherwise(F.size(F.try_variant_get(x, "$", "map<string,variant>")) > 0)
    )


def item_key_text(item_id: Column, k: Column | None = None) -> Column:
    """Text of a usable item id, or NULL for a keyless hit.

    A hit is keyless when its itemId is absent, JSON null, false, 0 or ''.
    Other values keep their text (numbers and true in JSON form).
    """
    k = kind(item_id) if k is None else k
    text = F.try_variant_get(item_id, "$", "string")
    keyless = (
        (k == "absent")
        | (k == "null")
        | ((k == "boolean") & (text == "false"))
        | ((k == "number") & (F.try_variant_get(item_id, "$", "double") == 0))
        | ((k == "text") & (text == ""))
    )
    return F.when(~keyless, F.when(k == "text", text).otherwise(F.to_json(item_id)))


def keyless_reason(item_id: Column) -> Column:
    """Why a hit has no usable key: 'absent', 'null', 'empty'; NULL when keyed."""
    k = kind(item_id)
    text = F.try_variant_get(item_id, "$", "string")
    return (
        F.when(k == "absent", F.lit("absent"))
        .when(k == "null", F.lit("null"))
        .when((k == "text") & (text == ""), F.lit("empty"))
        .when((k == "boolean") & (text == "false"), F.lit("empty"))
        .when((k == "number") & (F.try_variant_get(item_id, "$", "double") == 0), F.lit("empty"))
    )


def with_fields(df, source: str, names: list[str], prefix: str = "_f_"):
    """Extract the named keys of the variant column ``source`` once, with their kinds.

    Adds ``{prefix}{name}`` (the sub-value: SQL NULL when absent, a variant
    null for JSON null) and ``{prefix}{name}_kind``.  All keys come from one
    cast of the object to a struct of variants, which walks the object once
    instead of once per key; later expressions refer to these columns.
    """
    struct_type = "struct<" + ", ".join(f"`{n}`: variant" for n in names) + ">"
    holder = f"{prefix}struct"
    values = df.select("*", F.try_variant_get(F.col(source), "$", struct_type).alias(holder))
    values = values.select(*df.columns, *[F.col(holder)[n].alias(f"{prefix}{n}") for n in names])
    return values.select("*", *[kind(F.col(f"{prefix}{n}")).alias(f"{prefix}{n}_kind") for n in names])

"""Grade keys of population documents: grade type and grade value.

Unlike a sale's condition code, grade keys are case-sensitive and only the
``g<digits>`` and ``g<digits>_<digits>`` forms are numeric.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Special grade keys and their (grade type, grade value); ``g10`` is 10.0 for
# PSA and 9.5 for every other company.
SPECIAL_GRADES = {
    "auth": ("auth", None),
    "gA": ("auth", None),
    "g10": ("gem_mint", None),
    "g10b": ("gem_mint", "9.5"),
    "g10p": ("pristine", "10.0"),
    "perfect": ("perfect", "10.0"),
}

_NUMERIC = r"^g([0-9]+)(_([0-9]+))?\z"


def grade_type(key: Column) -> Column:
    chain = None
    for name, (kind, _) in SPECIAL_GRADES.items():
        chain = (F.when if chain is None else chain.when)(key == name, F.lit(kind))
    return chain.when(key.rlike(_NUMERIC), F.lit("numeric")).otherwise(F.lit("unknown"))


def grade_value(key: Column, company: Column) -> Column:
    """Grade value as DECIMAL(3,1), half up; NULL for auth and unknown keys."""
    numeric = F.when(
        F.regexp_extract(key, _NUMERIC, 2) == "",
        F.regexp_extract(key, _NUMERIC, 1),
    ).otherwise(F.concat(F.regexp_extract(key, _NUMERIC, 1), F.lit("."), F.regexp_extract(key, _NUMERIC, 3)))
    value = (
        F.when(key == "g10", F.when(company == "PSA", F.lit("10.0")).otherwise(F.lit("9.5")))
        .when(key == "g10b", F.lit(SPECIAL_GRADES["g10b"][1]))
        .when(key == "g10p", F.lit(SPECIAL_GRADES["g10p"][1]))
        .when(key == "perfect", F.lit(SPECIAL_GRADES["perfect"][1]))
        .when(key.isin("auth", "gA"), F.lit(None).cast("string"))
        .when(key.rlike(_NUMERIC), numeric)
    )
    return value.try_cast("decimal(3,1)")

"""Follower counts such as ``25k`` or ``1.4M`` turned into numbers.

Two readings are offered:

* ``exact`` (the default): the text must be 1-12 digits, optionally a point and 1-6 digits, and
  optionally one lower-case ``k`` or upper-case ``M``, nothing else. The number is multiplied in
  decimal arithmetic by 1000 or 1000000 and rounded down, giving BIGINT. Anything else is NULL.
* ``legacy``: the older cleaning rule, kept to audit its results. Only text ending in ``k`` or
  ``M`` is converted: every ``k`` becomes ``000`` (or every ``M`` becomes ``000000``) and the result
  is cast leniently to INT -- surrounding white space is ignored, a sign is allowed, a fraction is
  truncated toward zero, and a value outside INT is NULL. So ``1.5k`` gives 1 and ``512`` gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_PATTERN = r"^([0-9]{1,12}(\.[0-9]{1,6})?)([kM]?)\z"
_LENIENT_NUMBER = r"^\s*([+-]?)([0-9]*)(\.[0-9]*)?\s*$"


def parse_follower_count(text: Column, mode: str = "exact") -> Column:
    """Parse a follower-count column; see the module docstring for the two modes."""
    if mode == "exact":
        return parse_exact(text)
    if mode == "legacy":
        return parse_legacy(text)
    raise ValueError(f"unknown follower-count mode {mode!r}")


def parse_exact(text: Column) -> Column:
    number = F.regexp_extract(text, EXACT_PATTERN, 1)
    unit = F.regexp_extract(text, EXACT_PATTERN, 3)
    scale = F.when(unit == "k", F.lit(1000)).when(unit == "M", F.lit(1000000)).otherwise(F.lit(1))
    value = F.floor(number.try_cast("decimal(18,6)") * scale.cast("decimal(7,0)"))
    return F.when(text.rlike(EXACT_PATTERN), value.cast("bigint"))


def parse_legacy(text: Column) -> Column:
    expanded = F.when(text.endswith("k"), F.regexp_replace(text, "k", "000")).when(
        text.endswith("M"), F.regexp_replace(text, "M", "000000")
    )
    sign = F.regexp_extract(expanded, _LENIENT_NUMBER, 1)
    whole = F.regexp_extract(expanded, _LENIENT_NUMBER, 2)
    fraction = F.regexp_extract(expanded, _LENIENT_NUMBER, 3)
    numeric = expanded.rlike(_LENIENT_NUMBER) & (
        (F.length(whole) > 0) | (F.length(fraction) > 1)
    )
    truncated = F.concat(sign, F.when(F.length(whole) > 0, whole).otherwise(F.lit("0")))
    return F.when(numeric, truncated.try_cast("int"))

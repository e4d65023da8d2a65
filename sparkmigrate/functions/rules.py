"""Helpers for rule tables: sorted per-profile rule arrays, first match and overrides.

Rules are data. Each profile's rules are collected into one array sorted by ``seq`` and joined to
the data rows, and the rule logic runs as higher-order functions over that array, so the query plan
stays the same size however many rules there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmigrate.functions.columns import is_blank

def rule_arrays(
    rules: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str | Column],
    name: str = "rules",
) -> DataFrame:
    """One row per ``keys`` with its rules as an array of structs sorted by ``seq``.

    Rows that agree in ``keys`` and ``seq`` are copies, so one of them is kept.
    """
    deduped = rules.dropDuplicates([*keys, "seq"])
    cols = [F.col("seq")] + [F.col(f) if isinstance(f, str) else f for f in fields]
    return deduped.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*cols))).alias(name))


def first_match(rules: Column, value: Column, old_name: str = "old_name") -> Column:
    """The lowest-``seq`` rule whose old name is blank (a wildcard) or equals ``value`` ignoring case.

    An early wildcard beats a later exact name, and results never chain. Null when nothing matches.
    """
    return F.get(
        F.filter(rules, lambda r: is_blank(r[old_name]) | (F.lower(r[old_name]) == F.lower(value))),
        0,
    )


def pick_override(new: Column, old: Column) -> Column:
    """A non-blank override replaces the old text; a blank or null one keeps it."""
    return F.when(is_blank(new), old).otherwise(new)

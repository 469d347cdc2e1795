"""Comparing two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = ("live_rows", "new_rows", "added_rows", "removed_rows", "changed_rows")


def _differs(a: Column, b: Column, kind: str, rel_tol: float) -> Column:
    """Whether two values differ: null equals null, and doubles only need to be close."""
    if kind not in ("double", "float"):
        return ~a.eqNullSafe(b)
    close = F.abs(a - b) <= rel_tol * F.greatest(F.abs(a), F.abs(b))
    return ~(a.eqNullSafe(b) | F.coalesce(close, F.lit(False)))


def compare_versions(live: DataFrame, new: DataFrame, key: Sequence[str], rel_tol: float = 1e-9) -> DataFrame:
    """One row: rows of each version, and keys that were added, removed or have other values.

    Columns that only one version has count as changed. Keys are unique in both.
    """
    kinds = dict(new.dtypes)
    shared = [c for c in new.columns if c in live.columns and c not in key]
    one_sided = set(new.columns) != set(live.columns)
    sides = [df.select(*key, F.struct(F.lit(True).alias("there"), *shared).alias(name)) for name, df in (("live", live), ("new", new))]
    both = sides[0].join(sides[1], list(key), "full")
    there = {name: F.col(f"{name}.there").isNotNull() for name in ("live", "new")}
    changed = F.lit(one_sided)
    for c in shared:
        changed |= _differs(F.col(f"live.{c}"), F.col(f"new.{c}"), kinds[c], rel_tol)
    return both.agg(
        F.count_if(there["live"]).alias("live_rows"),
        F.count_if(there["new"]).alias("new_rows"),
        F.count_if(~there["live"]).alias("added_rows"),
        F.count_if(~there["new"]).alias("removed_rows"),
        F.count_if(there["live"] & there["new"] & changed).alias("changed_rows"),
    )

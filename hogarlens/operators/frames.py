"""Table verbs of the survey analysis scripts, with their null and naming rules.

Each is one or two DataFrame calls; they exist to pin down the behaviour the
analysis relies on where Spark's default differs:

* selecting a column twice keeps it once;
* columns can be dropped by position as well as by name;
* derived columns are added in order, so a later expression sees an earlier one;
* a natural join uses every shared column as a key and fails when none is shared;
* join keys that are both missing match each other (null-safe equality);
* a union stacks rows by column name and keeps duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Keep and reorder columns; a name given twice is kept once, at its first place."""
    seen: list[str] = []
    for c in cols:
        if c not in seen:
            seen.append(c)
    return df.select(*seen)


def drop_columns(df: DataFrame, names: Sequence[str] = (), positions: Sequence[int] = ()) -> DataFrame:
    """Drop columns by name and by 1-based position (as counted before any drop)."""
    by_position = [df.columns[p - 1] for p in positions]
    return df.drop(*{*names, *by_position})


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns in the given order; each expression sees the ones before it.

    Each step is a projection; Catalyst collapses consecutive projections into one,
    so the order costs nothing at run time.
    """
    return reduce(lambda acc, item: acc.withColumn(item[0], item[1]), exprs.items(), df)


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows whose condition is true; rows where it is unknown (null) are dropped.

    That is ``where``'s own rule, so the condition still reaches the Parquet scan.
    """
    return df.where(condition)


def rename_positional(df: DataFrame, prefix: str = "X") -> DataFrame:
    """Name the columns ``X1 … Xn`` by position."""
    return df.toDF(*[f"{prefix}{i}" for i in range(1, len(df.columns) + 1)])


def _null_safe_left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in keys])
    return left.join(r, cond, "left").drop(*[f"__r_{c}" for c in keys])


def left_join_key(left: DataFrame, right: DataFrame, keys: str | Sequence[str], null_safe: bool = False) -> DataFrame:
    """Left outer equi-join; repeated right keys repeat the left row.

    With ``null_safe`` missing keys match each other, as in the analysis scripts;
    household keys are never missing, so the jobs use the plain equi-join.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if null_safe:
        return _null_safe_left_join(left, right, keys)
    return left.join(right, keys, "left")


def left_join_natural(left: DataFrame, right: DataFrame, null_safe: bool = True) -> DataFrame:
    """Left join on every column name the two tables share; an error if they share none."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("the tables share no column to join on")
    return left_join_key(left, right, shared, null_safe=null_safe)


def union_all(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, frames)

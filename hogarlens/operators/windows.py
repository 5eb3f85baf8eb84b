"""Ordered prefix sums that do not put a whole group into one task.

A window ``partitionBy(g).orderBy(o)`` sends every row of group ``g`` to one
task; with one hot group (or a single group, as for a global ranking) that
task holds a large share of the data. The helpers here scan in two levels:

1. rows are cut into ordered buckets (``bucket`` must never decrease as the
   order column increases); each (group, bucket) is scanned by its own window;
2. the per-bucket totals — one row per bucket — are scanned per group to give
   each bucket's offset, then added back with an equi-join on (group, bucket).

Work per task is bounded by the bucket size and by the number of buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_prefix_sums(df: DataFrame, group_cols: list[str], order_cols: list[str], bucket: Column,
                         sum_cols: list[str], prefix: str = "cum_") -> DataFrame:
    """Add ``<prefix><c>``: the sum of ``c`` over rows of the same group up to and
    including the current row in ``order_cols`` order (rows with equal order
    values are counted in row order, so pass a unique order within a group).
    """
    b = "__bucket"
    data = df.withColumn(b, bucket)
    keys = list(group_cols) + [b]
    totals = data.groupBy(*keys).agg(*[F.sum(c).alias(f"__tot_{c}") for c in sum_cols])
    before = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))) \
        .orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[F.coalesce(F.sum(f"__tot_{c}").over(before), F.lit(0))
                                     .alias(f"__off_{c}") for c in sum_cols])
    within = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    scanned = data.select("*", *[F.sum(c).over(within).alias(f"__in_{c}") for c in sum_cols])
    # Rows whose group key is missing form a group of their own, as in the windows.
    same = [F.col(f"s.`{k}`").eqNullSafe(F.col(f"o.`{k}`")) for k in keys]
    joined = scanned.alias("s").join(offsets.alias("o"), same).select("s.*", *[f"__off_{c}" for c in sum_cols])
    return joined.select(*df.columns, *[(F.col(f"__off_{c}") + F.col(f"__in_{c}")).alias(f"{prefix}{c}")
                                        for c in sum_cols])


def running_sum(df: DataFrame, value: str, partition_cols: list[str], order_col: str,
                out: str = "running_sum", bucket_width: int = 4096) -> DataFrame:
    """Running sum of ``value`` within each partition in ``order_col`` order.

    Follows the analysis rule that a running sum is missing from the first
    missing value onward. ``order_col`` is an integer position (unique within
    a partition); rows are bucketed by ``order_col div bucket_width`` so a
    very long partition is scanned by many tasks.
    """
    data = df.withColumns({
        "__v": F.coalesce(F.col(value), F.lit(0)),
        "__null": F.col(value).isNull().cast("long"),
    })
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width))
    scanned = bucketed_prefix_sums(data, partition_cols, [order_col], bucket, ["__v", "__null"])
    result = F.when(F.col("cum___null") == 0, F.col("cum___v"))
    return scanned.select(*df.columns, result.alias(out))

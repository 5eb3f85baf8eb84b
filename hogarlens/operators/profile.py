"""Descriptive statistics of the household features.

Each profile is ONE aggregation pass over the feature table (partial
aggregates combine map-side), reshaped into one row per variable with
``stack``. Nothing row-sized reaches the driver; histogram edges are the only
values read back, eight numbers per call.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hogarlens.functions.expressions import EDUCATION_LABELS, TENURE_LABELS, recode
from hogarlens.operators.features import CATEGORICAL, FEATURES, NUMERIC
from hogarlens.operators.windows import bucketed_prefix_sums

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
HISTOGRAM_BINS = 30
RANGE_BUCKETS = 1024  # into which exact quantiles cut a range of values
# A value lying exactly on a bin edge belongs to the lower bin (right-closed
# bins); the small offset keeps that true under floating-point rounding.
EDGE_EPSILON = 1e-8


def _stack(agg: DataFrame, names: list[str], fields: list[str], field_types: dict[str, str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``<field>__<name>`` into one row per name."""
    structs = [F.struct(F.lit(n).alias("variable"),
                        *[F.col(f"{f}__{n}").cast(field_types[f]).alias(f) for f in fields])
               for n in names]
    return agg.select(F.inline(F.array(*structs)))


def exact_quantiles(df: DataFrame, columns: list[str], shares: list[float] = QUARTILES) -> dict[str, list[float]]:
    """Quantiles with linear interpolation between order statistics, nulls ignored; no entry for an empty column.

    Every round counts the values of each open range in ``RANGE_BUCKETS`` buckets and goes on within the
    buckets that hold a wanted rank, until such a bucket holds a single distinct value. Memory depends
    neither on rows nor on distinct values: only bucket counts are shuffled and read back. A table of
    n evenly spread values takes about log n / log ``RANGE_BUCKETS`` rounds, each a pass over ``df``,
    which should be cheap to read again.
    """
    values = (df.select(*[F.col(c).cast("double").alias(c) for c in columns])
              .unpivot([], columns, "variable", "x").where("x is not null"))
    ends = values.groupBy("variable").agg(F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).collect()
    places = {r["variable"]: [(r["n"] - 1) * q for q in shares] for r in ends}
    ranks = {v: {k for p in ps for k in (math.floor(p), math.ceil(p))} for v, ps in places.items()}
    found: dict[tuple[str, int], float] = {}
    open_ranges = [(r["variable"], r["lo"], r["hi"], 0) for r in ends]
    while open_ranges:
        ranges = df.sparkSession.createDataFrame(
            [(i, *r[:3]) for i, r in enumerate(open_ranges)], "range int, variable string, lo double, hi double")
        # Both ends have a bucket of their own, so every round narrows the range. Halves can't overflow.
        x, lo, hi = F.col("x"), F.col("lo"), F.col("hi")
        inner = F.floor(F.try_divide(x / 2 - lo / 2, hi / 2 - lo / 2) * RANGE_BUCKETS)
        bucket = F.when(x == lo, -1).when(x == hi, RANGE_BUCKETS + 1).otherwise(F.coalesce(inner, F.lit(0)))
        counted = (values.join(F.broadcast(ranges), "variable").where((x >= lo) & (x <= hi))
                   .groupBy("range", bucket.alias("bucket"))
                   .agg(F.count("x").alias("n"), F.min("x").alias("least"), F.max("x").alias("most"))
                   .orderBy("range", "bucket").collect())
        below = [r[3] for r in open_ranges]
        inside = []
        for r in counted:
            variable, start = open_ranges[r["range"]][0], below[r["range"]]
            below[r["range"]] += r["n"]
            wanted = [k for k in ranks[variable] if start <= k < start + r["n"]]
            if wanted and r["least"] < r["most"]:
                inside.append((variable, r["least"], r["most"], start))
            else:
                found.update({(variable, k): r["least"] for k in wanted})
        open_ranges = inside

    def at(variable: str, place: float) -> float:
        low, high = math.floor(place), math.ceil(place)
        if low == high:
            return found[variable, low]
        return (high - place) * found[variable, low] + (place - low) * found[variable, high]

    return {v: [at(v, p) for p in ps] for v, ps in places.items()}


def profile_numeric(features: DataFrame, columns: list[str] = NUMERIC, approx: bool = False,
                    accuracy: int = 100_000) -> DataFrame:
    """Count, mean, sample sd and quartiles per numeric column, nulls ignored.

    Exact quartiles come from :func:`exact_quantiles`, which reads ``features`` a few times.
    ``approx=True`` takes one pass with ``percentile_approx`` (a mergeable sketch, a value of the
    column within ``1 / accuracy`` of the rank); the minimum and maximum stay exact.
    """
    points = ["p0", "p25", "p50", "p75", "p100"]
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n__{c}"), F.avg(x).alias(f"mean__{c}"),
                 F.stddev_samp(x).alias(f"sd__{c}")]
        if approx:
            q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
            aggs += [F.min(x).alias(f"p0__{c}"), q[0].alias(f"p25__{c}"), q[1].alias(f"p50__{c}"),
                     q[2].alias(f"p75__{c}"), F.max(x).alias(f"p100__{c}")]
    if not approx:
        quantiles = exact_quantiles(features, columns)
        aggs += [F.lit(quantiles.get(c, [None] * 5)[i]).alias(f"{name}__{c}") for c in columns for i, name in enumerate(points)]
    agg = features.agg(*aggs)
    fields = ["n", "mean", "sd", *points]
    types = {f: "double" for f in fields} | {"n": "bigint"}
    return _stack(agg, columns, fields, types)


def summary_table(features: DataFrame, columns: list[str] = NUMERIC) -> DataFrame:
    """N, mean, sample sd, min and max per numeric column (nulls ignored)."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n__{c}"), F.avg(x).alias(f"mean__{c}"),
                 F.stddev_samp(x).alias(f"sd__{c}"), F.min(x).alias(f"min__{c}"),
                 F.max(x).alias(f"max__{c}")]
    fields = ["n", "mean", "sd", "min", "max"]
    types = {f: "double" for f in fields} | {"n": "bigint"}
    return _stack(features.agg(*aggs), columns, fields, types)


def _is_missing(df: DataFrame, c: str) -> Column:
    dtype = dict(df.dtypes)[c]
    missing = F.col(c).isNull()
    if dtype in ("double", "float"):
        missing = missing | F.isnan(F.col(c))
    return missing


def profile_missing(features: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """Missing count (null, or NaN for floating columns) and complete share per column."""
    total = F.count(F.lit(1))
    aggs = []
    for c in columns:
        n_missing = F.count_if(_is_missing(features, c))
        aggs += [n_missing.alias(f"n_missing__{c}"),
                 (1 - F.try_divide(n_missing, total)).alias(f"complete_rate__{c}")]
    types = {"n_missing": "bigint", "complete_rate": "double"}
    return _stack(features.agg(*aggs), columns, ["n_missing", "complete_rate"], types)


def profile_categorical(features: DataFrame, columns: list[str] = CATEGORICAL, top: int = 4) -> DataFrame:
    """Distinct level count and the ``top`` most frequent levels per categorical column.

    Levels are ranked by count descending, ties by level ascending. The count
    per (variable, level) is a partial aggregation; the ranking window runs
    over the level counts only, whose size is the number of levels.
    """
    long = features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("int").alias("level")) for c in columns
    ])).alias("kv")).select("kv.*").where(F.col("level").isNotNull())
    counts = long.groupBy("variable", "level").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("variable").orderBy(F.desc("n"), F.asc("level"))
    ranked = counts.select(
        "variable", F.row_number().over(w).cast("int").alias("rank"), "level", "n",
        F.count(F.lit(1)).over(Window.partitionBy("variable")).alias("n_unique"))
    return ranked.where(F.col("rank") <= top)


def recode_labels(features: DataFrame) -> DataFrame:
    """Add ``education_label`` and ``tenure_label`` display labels to the feature rows."""
    return features.withColumns({
        "education_label": recode("max_education", EDUCATION_LABELS),
        "tenure_label": recode("tenure", TENURE_LABELS),
    })


def counts_by_class(labelled: DataFrame, label: str = "Pobre") -> DataFrame:
    """Household counts per display level of education and tenure, split by label.

    ``labelled`` is the output of :func:`recode_labels`; a null label is a level.
    """
    long = labelled.select(F.col(label).cast("int").alias(label), F.explode(F.array(
        F.struct(F.lit("education").alias("feature"), F.col("education_label").alias("level")),
        F.struct(F.lit("tenure").alias("feature"), F.col("tenure_label").alias("level")),
    )).alias("kv")).select("kv.feature", "kv.level", label)
    return long.groupBy("feature", "level", label).agg(F.count(F.lit(1)).alias("n"))


def feature_ranges(features: DataFrame, columns: list[str]) -> dict[str, tuple]:
    """Non-null minimum and maximum of each column (one small aggregate)."""
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"mn__{c}"),
                 F.max(F.col(c).cast("double")).alias(f"mx__{c}")]
    row = features.agg(*aggs).first()
    return {c: (row[f"mn__{c}"], row[f"mx__{c}"]) for c in columns}


def histogram_bins(x: Column, mn: float, mx: float, bins: int = HISTOGRAM_BINS):
    """(bin, lo, hi) of value ``x`` for ``bins`` right-closed bins centred on min .. max.

    The bin width is ``w = (mx - mn) / (bins - 1)`` and bin ``b`` covers
    ``(mn + (b - 0.5) w, mn + (b + 0.5) w]``. A constant column has one bin.
    """
    w = (mx - mn) / (bins - 1)
    if w == 0:
        return F.lit(0), F.lit(mn), F.lit(mn)
    b = F.ceil((x - F.lit(mn)) / F.lit(w) + F.lit(0.5) - F.lit(EDGE_EPSILON)) - 1
    lo = F.lit(mn) + (b - F.lit(0.5)) * F.lit(w)
    hi = F.lit(mn) + (b + F.lit(0.5)) * F.lit(w)
    return b.cast("int"), lo, hi


def histogram_by_class(features: DataFrame, columns: list[str] = NUMERIC, label: str = "Pobre",
                       bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts per (feature, bin, label) with bins shared by both classes; nulls excluded.

    A first small aggregate finds each column's range; the bins are then
    plain arithmetic inside one grouped count (no join, no sort).
    """
    ranges = feature_ranges(features, columns)
    parts = []
    for c in columns:
        mn, mx = ranges[c]
        if mn is None:
            continue
        x = F.col(c).cast("double")
        b, lo, hi = histogram_bins(x, mn, mx, bins)
        parts.append(F.when(x.isNotNull(), F.struct(
            F.lit(c).alias("feature"), b.alias("bin"), lo.alias("lo"), hi.alias("hi"))))
    if not parts:
        return features.sparkSession.createDataFrame(
            [], "feature string, bin int, lo double, hi double, Pobre int, n bigint")
    long = (features.select(F.col(label).cast("int").alias(label), F.explode(F.array(*parts)).alias("kv"))
            .where(F.col("kv").isNotNull()).select("kv.*", label))
    return long.groupBy("feature", "bin", "lo", "hi", label).agg(F.count(F.lit(1)).alias("n"))


def descriptive_report(features: DataFrame, label: str = "Pobre") -> DataFrame:
    """Class-split level counts and histograms in one table.

    Columns: ``feature, level, bin, lo, hi, Pobre, n``; categorical rows have
    null bin edges, numeric rows a null level.
    """
    cats = counts_by_class(recode_labels(features), label).select(
        "feature", "level", F.lit(None).cast("int").alias("bin"), F.lit(None).cast("double").alias("lo"),
        F.lit(None).cast("double").alias("hi"), label, "n")
    nums = histogram_by_class(features, NUMERIC, label).select(
        "feature", F.lit(None).cast("string").alias("level"), "bin", "lo", "hi", label, "n")
    return cats.unionByName(nums)


def weighted_poverty_by_domain(households: DataFrame, domains: DataFrame, label: str = "Pobre",
                               weight: str = "Fex_c") -> DataFrame:
    """Expansion-weighted poverty rate per survey domain.

    Households carry their domain's department code; names in the household
    table may differ in case or spacing, so the clean name and area come from
    the domain lookup joined on the code (a fixed-size table, broadcast by
    adaptive execution). One aggregate over the households, partial per task.
    Columns: ``Depto, Dominio, area, n_households, weighted_households,
    poverty_rate`` (weighted share of households with label 1).
    """
    per = households.groupBy("Depto").agg(
        F.count(F.lit(1)).alias("n_households"),
        F.sum(F.col(weight)).alias("weighted_households"),
        F.sum(F.when(F.col(label) == 1, F.col(weight)).otherwise(F.lit(0.0))).alias("__poor"),
    )
    joined = per.join(domains.select("Depto", "Dominio", "area"), "Depto", "left")
    return joined.select("Depto", "Dominio", "area", "n_households", "weighted_households",
                         F.try_divide(F.col("__poor"), F.col("weighted_households")).alias("poverty_rate"))


def sample_shift(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row per feature: how far its distribution in ``test`` is from that in ``train``.

    ``distance`` is half the summed difference of the level shares for categorical features and the
    largest difference of the cumulative shares for numeric ones; it is null when a sample has no
    value. ``n_unseen`` counts test rows with a level that ``train`` lacks. Rows are counted per
    distinct value first; the rest works on those counts.
    """
    def values(rows: DataFrame, in_test: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in FEATURES])
        return rows.select(F.inline(pairs), F.lit(1 - in_test).alias("train"), F.lit(in_test).alias("test"))

    counts = values(train, 0).unionByName(values(test, 1)).groupBy("feature", "x").agg(
        F.sum("train").alias("train"), F.sum("test").alias("test"))
    known = F.col("x").isNotNull()
    totals = counts.groupBy("feature").agg(
        *[F.sum(F.when(known, F.col(c)).otherwise(0)).alias(f"n_{c}") for c in ("train", "test")],
        *[F.sum(c).alias(f"rows_{c}") for c in ("train", "test")],
        F.sum(F.when(known & (F.col("train") == 0), F.col("test")).otherwise(0)).alias("unseen"))
    ordered = bucketed_prefix_sums(counts.where(known), ["feature"], ["x"], F.floor(F.col("x") * 64), ["train", "test"])

    def gap(a: str, b: str) -> Column:
        return F.abs(F.try_divide(F.col(a), F.col("n_train")) - F.try_divide(F.col(b), F.col("n_test")))

    gaps = ordered.join(totals, "feature").groupBy("feature").agg(
        (F.sum(gap("train", "test")) / 2).alias("between_levels"), F.max(gap("cum_train", "cum_test")).alias("cumulative"))
    categorical = F.col("feature").isin(CATEGORICAL)
    every = train.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in FEATURES])).alias("feature"))

    def null_share(sample: str) -> Column:
        return F.try_divide(F.col(f"rows_{sample}") - F.col(f"n_{sample}"), F.col(f"rows_{sample}"))

    return every.join(totals, "feature", "left").join(gaps, "feature", "left").select(
        "feature", *[F.coalesce(f"n_{c}", F.lit(0)).alias(f"n_{c}") for c in ("train", "test")],
        *[null_share(c).alias(f"null_share_{c}") for c in ("train", "test")],
        F.when(categorical, F.col("between_levels")).otherwise(F.col("cumulative")).alias("distance"),
        F.when(categorical, F.coalesce("unseen", F.lit(0))).alias("n_unseen"))


def estimated_poverty_by_domain(households: DataFrame, scored: DataFrame, domains: DataFrame,
                                weight: str = "Fex_c") -> DataFrame:
    """Poverty rate of unlabelled households per survey domain, from their probabilities of being poor.

    ``scored (id, p_poor)`` has one row per household at most; households without a probability count in
    ``n_households`` but not in the rate, and ``scored_share`` tells how much of the domain's weight the rate
    rests on. Names come from the domain lookup.
    """
    p = F.col("p_poor")
    w = F.col(weight)
    per = households.select("id", "Depto", weight).join(scored.select("id", "p_poor"), "id", "left").groupBy("Depto").agg(
        F.count(F.lit(1)).alias("n_households"), F.count(p).alias("n_scored"), F.sum(w).alias("__all"),
        F.sum(F.when(p.isNotNull(), w).otherwise(0.0)).alias("__scored"), F.sum(w * p).alias("__poor"))
    return per.join(domains.select("Depto", "Dominio"), "Depto", "left").select(
        "Depto", "Dominio", "n_households", "n_scored", F.try_divide("__scored", "__all").alias("scored_share"),
        F.try_divide("__poor", "__scored").alias("poverty_rate"))

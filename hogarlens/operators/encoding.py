"""Level tables, encodings, the design matrix, scaling and cross-validation folds.

Categorical features are small-cardinality codes. Their sorted level lists
are learned on the labelled sample with one ``distinct`` aggregate and read
back to the driver (a questionnaire has only a few codes per question); encodings
then become CASE expressions compiled into the projection, so no join, and in
particular no shuffle keyed on a handful of code values, is needed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hogarlens.functions.expressions import CLASS_NAMES, recode
from hogarlens.operators.features import CATEGORICAL, FEATURES, NUMERIC
from hogarlens.operators.windows import bucketed_prefix_sums


def _distinct_levels(features: DataFrame, columns: list[str]) -> DataFrame:
    return features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("int").alias("level")) for c in columns
    ])).alias("kv")).select("kv.*").where(F.col("level").isNotNull()).distinct()


def category_levels(features: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    """(variable, level, position): sorted distinct non-null codes, 1-based positions."""
    long = _distinct_levels(features, columns).withColumn("one", F.lit(1))
    # Buckets by level value: monotone in the order, and every bucket is small.
    ranked = bucketed_prefix_sums(long, ["variable"], ["level"], F.col("level"), ["one"])
    return ranked.select("variable", "level", F.col("cum_one").cast("int").alias("position"))


def fit_levels(features: DataFrame, columns: list[str] = CATEGORICAL) -> dict[str, list[int]]:
    """Sorted level lists per categorical column, learned from ``features``.

    Only the distinct codes reach the driver; pass columns of questionnaire codes, not of free values.
    """
    levels: dict[str, list[int]] = {c: [] for c in columns}
    for row in _distinct_levels(features, columns).collect():
        levels[row["variable"]].append(row["level"])
    return {c: sorted(v) for c, v in levels.items()}


def position_of(c: str | Column, levels: list[int]) -> Column:
    """1-based position of a code in ``levels``; null for null or unseen codes."""
    return recode(c, {lvl: i + 1 for i, lvl in enumerate(levels)}).cast("int")


def ordinal_encode(features: DataFrame, levels: dict[str, list[int]]) -> DataFrame:
    """Add ``education_pos`` and ``tenure_pos`` (positions in the train level lists)."""
    return features.withColumns({
        "education_pos": position_of("max_education", levels["max_education"]),
        "tenure_pos": position_of("tenure", levels["tenure"]),
    })


def label_encode(df: DataFrame, label: str = "Pobre") -> DataFrame:
    """Add ``pobre_class`` ('No'/'Yes') and ``pobre_back`` (its 0/1 inverse)."""
    names = recode(label, CLASS_NAMES)
    back = recode("pobre_class", {v: k for k, v in CLASS_NAMES.items()}).cast("int")
    return df.withColumn("pobre_class", names).withColumn("pobre_back", back)


def design_terms(levels: dict[str, list[int]], numeric: list[str] = NUMERIC) -> list[str]:
    """Names of the design columns: first level of each category omitted."""
    edu = [f"max_education_{lvl}" for lvl in levels["max_education"][1:]]
    ten = [f"tenure_{lvl}" for lvl in levels["tenure"][1:]]
    return edu + list(numeric) + ten


def term_features(terms: list[str]) -> list[str]:
    """The feature that each design column comes from."""
    return [next(f for f in FEATURES if t == f or t.startswith(f"{f}_")) for t in terms]


def design_array(levels: dict[str, list[int]], numeric: list[str] = NUMERIC) -> Column:
    """array<double> of indicator and numeric columns in :func:`design_terms` order."""
    edu = [(F.col("max_education") == lvl).cast("double") for lvl in levels["max_education"][1:]]
    nums = [F.col(c).cast("double") for c in numeric]
    ten = [(F.col("tenure") == lvl).cast("double") for lvl in levels["tenure"][1:]]
    return F.array(*(edu + nums + ten))


@dataclass
class DesignMatrix:
    """Complete labelled rows with their numeric design vector.

    ``frame`` has ``id, lone_female_head, Pobre, features`` (plus the six
    feature columns when ``keep_features``); ``terms`` names the vector
    entries; ``n_dropped`` counts de-duplicated rows dropped as incomplete.
    """

    frame: DataFrame
    terms: list[str]
    levels: dict[str, list[int]]
    incomplete: DataFrame = field(repr=False)

    @property
    def n_dropped(self) -> int:
        return self.incomplete.count()


def complete_rows(features: DataFrame, columns: list[str] = FEATURES) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if c in ("crowding", "contributor_share"):
            cond = cond & ~F.isnan(F.col(c))
    return cond


def design_matrix(features: DataFrame, levels: dict[str, list[int]] | None = None,
                  label: str = "Pobre", keep_features: bool = False) -> DesignMatrix:
    """Indicator-expanded model matrix of the six features for complete rows.

    Exact repeated feature rows count once; rows with any feature null are
    dropped (their number is ``n_dropped``). Levels default to those of
    ``features`` itself.
    """
    levels = levels or fit_levels(features)
    rows = features.distinct()
    ok = complete_rows(rows)
    kept = rows.where(ok)
    cols = ["id", "lone_female_head"] + ([label] if label else [])
    extra = [c for c in FEATURES if c not in cols] if keep_features else []
    frame = kept.select(*cols, *extra, design_array(levels).alias("features"))
    return DesignMatrix(frame, design_terms(levels), levels, rows.where(~ok))


@dataclass
class Standardizer:
    """Column means and sample standard deviations learned on one table."""

    means: dict[str, float]
    sds: dict[str, float | None]

    def z(self, c: str) -> Column:
        sd = self.sds[c]
        if not sd:
            return F.lit(None).cast("double")
        return (F.col(c).cast("double") - F.lit(self.means[c])) / F.lit(sd)

    def transform(self, df: DataFrame, prefix: str = "z_") -> DataFrame:
        return df.withColumns({f"{prefix}{c}": self.z(c) for c in self.means})


def fit_standardizer(df: DataFrame, columns: list[str] = NUMERIC) -> Standardizer:
    """Learn mean and sample sd (divisor n - 1) of each column in one aggregate."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m__{c}"),
                 F.stddev_samp(F.col(c).cast("double")).alias(f"s__{c}")]
    row = df.agg(*aggs).first()
    return Standardizer({c: row[f"m__{c}"] for c in columns}, {c: row[f"s__{c}"] for c in columns})


def stratified_folds(rows: DataFrame, k: int = 5, seed: int = 123, label: str = "Pobre",
                     buckets: int = 1024) -> DataFrame:
    """(id, label, fold): each id in one of ``k`` folds, balanced within each label.

    Ids are put in a pseudo-random order by a seeded hash (ties by id), ranked
    within their label with the two-level scan, and dealt round-robin, so fold
    sizes within a label differ by at most one and the result does not depend
    on partitioning.
    """
    ids = rows.select("id", F.col(label).cast("int").alias(label)).distinct()
    h = F.xxhash64(F.lit(seed), F.col("id"))
    data = ids.select("id", label, h.alias("__h"), F.lit(1).alias("__one"))
    bucket = F.pmod(F.col("__h"), F.lit(buckets))
    data = data.withColumn("__b", bucket)
    ranked = bucketed_prefix_sums(data, [label], ["__b", "__h", "id"], F.col("__b"), ["__one"])
    fold = (F.pmod(F.col("cum___one") - 1, F.lit(k)) + 1).cast("int")
    return ranked.select("id", label, fold.alias("fold"))

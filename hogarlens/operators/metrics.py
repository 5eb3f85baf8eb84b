"""Classification metrics of scores against the poverty label.

All metrics are grouped (by default per ``model``) and take an explicit event
class. The survey analysis treats the first class name, "No" (not poor, code
0), as the event class, so its "sensitivity" is the recall of non-poor
households and its "specificity" the recall of poor households; ``event=0``
reproduces that, ``event=1`` gives the usual reading.

Counts are conditional aggregates in one ``groupBy``. Curve metrics (ROC and
precision-recall areas) aggregate rows per distinct score first and scan the
distinct scores with the two-level prefix sums of
:mod:`hogarlens.operators.windows`, so no task ever sorts a whole model.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hogarlens.functions.stats import accuracy_tests
from hogarlens.operators.windows import bucketed_prefix_sums

SCORE_BUCKETS = 1 << 16
NORMAL_95 = 1.959964  # half the width of a 95% interval in standard errors


def scores_attach(households: DataFrame, scores: DataFrame, label: str = "Pobre",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (household, model) scored: ``id, model, Pobre, score`` and the household columns to ``keep``.

    Re-sent score rows are copies of each other, so one row is kept per
    (id, model). Scores of ids that are not labelled households are dropped;
    alignment is by key, never by position.
    """
    s = scores.select("id", "model", "score").dropDuplicates(["id", "model"])
    h = households.select("id", F.col(label).cast("int").alias(label), *keep)
    return s.join(h, "id").select("id", "model", label, "score", *keep)


def threshold_classify(scores: DataFrame, cutoff: float | Column = 0.5, score: str = "score",
                       out: str = "pobre") -> DataFrame:
    """``out`` = 1 when score > cutoff (strict), 0 when not, null when the score is null."""
    c = cutoff if isinstance(cutoff, Column) else F.lit(float(cutoff))
    return scores.withColumn(out, (F.col(score) > c).cast("int"))


def classify_scores(scores: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """(id, model, pobre) per distinct (id, model) of a score table."""
    s = scores.select("id", "model", "score").dropDuplicates(["id", "model"])
    return threshold_classify(s, cutoff).select("id", "model", "pobre")


def counted(condition: Column, weight: str | None = None) -> Column:
    """Number of rows that meet the condition; with ``weight``, each row stands for that many equal ones."""
    if weight is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(weight).cast("bigint"))), F.lit(0))


def confusion_counts(scored: DataFrame, cutoff: float = 0.5, group: str = "model",
                     label: str = "Pobre", score: str = "score", weight: str | None = None) -> DataFrame:
    """Per group the four cells ``p<predicted>a<actual>`` of non-null scores."""
    s = scored.where(F.col(score).isNotNull())
    pred = (F.col(score) > cutoff).cast("int")
    act = F.col(label)
    cells = {f"p{p}a{a}": counted((pred == p) & (act == a), weight).alias(f"p{p}a{a}")
             for p in (0, 1) for a in (0, 1)}
    return s.groupBy(group).agg(*cells.values())


def confusion_matrix(counts: DataFrame, group: str = "model") -> DataFrame:
    """(group, predicted, actual, n) for all four cells, empty cells as 0."""
    cells = [F.struct(F.lit(p).alias("predicted"), F.lit(a).alias("actual"),
                      F.col(f"p{p}a{a}").cast("bigint").alias("n")) for p in (0, 1) for a in (0, 1)]
    return counts.select(group, F.inline(F.array(*cells)))


def _cells(event: int):
    """(TP, FN, FP, TN) columns for the given event class."""
    other = 1 - event
    return (F.col(f"p{event}a{event}"), F.col(f"p{other}a{event}"),
            F.col(f"p{event}a{other}"), F.col(f"p{other}a{other}"))


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def accuracy_kappa(counts: DataFrame, group: str = "model") -> DataFrame:
    """Accuracy and Cohen's kappa; kappa is null when chance agreement is 1."""
    tp, fn, fp, tn = _cells(1)
    n = tp + fn + fp + tn
    p0 = _ratio(tp + tn, n)
    pe = _ratio(tp + fp, n) * _ratio(tp + fn, n) + _ratio(fn + tn, n) * _ratio(fp + tn, n)
    kappa = F.when(pe != 1, (p0 - pe) / (1 - pe))
    return counts.select(group, p0.alias("accuracy"), kappa.alias("kappa"))


def sensitivity_specificity(counts: DataFrame, event: int = 0, group: str = "model") -> DataFrame:
    """Recall of the event class and of the other class."""
    tp, fn, fp, tn = _cells(event)
    return counts.select(group, _ratio(tp, tp + fn).alias("sensitivity"),
                         _ratio(tn, tn + fp).alias("specificity"))


def precision_recall_f1(counts: DataFrame, event: int = 0, group: str = "model") -> DataFrame:
    """Precision, recall and F1 of the event class; null where a denominator is 0."""
    tp, fn, fp, tn = _cells(event)
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = F.try_divide(2 * precision * recall, precision + recall)
    return counts.select(group, precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def confusion_statistics(counts: DataFrame, event: int = 0, group: str = "model") -> DataFrame:
    """The full two-class confusion statistics per group.

    Exact (Clopper-Pearson) 95% interval of accuracy, the one-sided exact test
    of accuracy against the no-information rate and McNemar's test are
    computed from each group's four counts in a vectorised pandas UDF.
    """
    tp, fn, fp, tn = _cells(event)
    n = tp + fn + fp + tn
    sens = _ratio(tp, tp + fn)
    spec = _ratio(tn, tn + fp)
    nir = F.greatest(_ratio(tp + fn, n), _ratio(fp + tn, n))
    base = counts.select(
        group,
        _ratio(tp + tn, n).alias("accuracy"),
        sens.alias("sensitivity"),
        spec.alias("specificity"),
        _ratio(tp, tp + fp).alias("ppv"),
        _ratio(tn, tn + fn).alias("npv"),
        _ratio(tp + fn, n).alias("prevalence"),
        _ratio(tp, n).alias("detection_rate"),
        _ratio(tp + fp, n).alias("detection_prevalence"),
        ((sens + spec) / 2).alias("balanced_accuracy"),
        nir.alias("nir"),
        (tp + tn).alias("__correct"), n.alias("__n"), fp.alias("__fp"), fn.alias("__fn"),
    )
    tests = accuracy_tests("__correct", "__n", "nir", "__fp", "__fn")
    return base.withColumn("__t", tests).select(
        group, "accuracy", "sensitivity", "specificity", "ppv", "npv", "prevalence", "detection_rate",
        "detection_prevalence", "balanced_accuracy", "nir",
        "__t.acc_lower", "__t.acc_upper", "__t.acc_p_value", "__t.mcnemar_p_value")


def _score_counts(scored: DataFrame, value: Column, group: str, label: str, event: int,
                  weight: str | None = None) -> DataFrame:
    """Rows per (group, value) with counts of event rows ``pos`` and others ``neg``."""
    s = scored.where(value.isNotNull()).select(F.col(group), value.alias("__value"), F.col(label),
                                               *([weight] if weight else []))
    return s.groupBy(group, "__value").agg(counted(F.col(label) == event, weight).alias("pos"),
                                            counted(F.col(label) == 1 - event, weight).alias("neg"))


def _auc_from_counts(counts: DataFrame, group: str) -> DataFrame:
    """Rank-statistic AUC from per-distinct-value counts; ties count one half."""
    bucket = F.floor(F.col("__value") * SCORE_BUCKETS)
    cum = bucketed_prefix_sums(counts, [group], ["__value"], bucket, ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    per = cum.groupBy(group).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("__wins"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("__wins") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return per.select(group, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"),
                      auc.alias("roc_auc"))


def roc_auc(scored: DataFrame, group: str = "model", label: str = "Pobre", score: str = "score",
            weight: str | None = None) -> DataFrame:
    """Area under the ROC curve of ``score`` for the poor class (label 1).

    It is the share of (poor, not poor) pairs ranked correctly, ties counting
    one half, computed from counts per distinct score without forming pairs.
    """
    return _auc_from_counts(_score_counts(scored, F.col(score).cast("double"), group, label, 1, weight), group)


def roc_auc_approx(scored: DataFrame, group: str = "model", label: str = "Pobre", score: str = "score",
                   bins: int = 1000) -> DataFrame:
    """ROC area from scores counted in bins of about equally many rows.

    The edges are approximate quantiles of each group, so the scale of the scores doesn't matter. Rows
    whose score equals an edge are counted by themselves, which keeps frequent scores exact; scores
    between two edges count as equal. The error is at most about ``1 / bins``, and a group needs only
    ``2 * bins`` counts.
    """
    s = scored.where(F.col(score).isNotNull()).select(group, label, F.col(score).cast("double").alias("__s"))
    edges = s.groupBy(group).agg(
        F.percentile_approx("__s", [i / bins for i in range(bins + 1)], 10 * bins).alias("__edges"))
    # Binary search for the number of edges below the score.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range((bins + 1).bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get("__edges", at + step - 1) < F.col("__s"), at + step).otherwise(at))
    placed = s.join(edges, group).withColumn("__below", below)
    on_edge = F.coalesce(F.get("__edges", F.col("__below")) == F.col("__s"), F.lit(False)).cast("int")
    return _auc_from_counts(
        _score_counts(placed, (2 * F.col("__below") + on_edge) / F.lit(2.0 * bins + 4), group, label, 1), group)


def auc_difference(scored: DataFrame, group: str = "model", label: str = "Pobre", score: str = "score") -> DataFrame:
    """Difference of the ROC areas of each two models over the rows that both scored, with its 95% interval.

    A row's placement is the share of the other class that its score ranks on the right side, ties
    counting one half. The area is the mean placement of the poor rows; the variance of the difference
    comes from the differences of a row's two placements, class by class, so the models' correlation is
    accounted for. Rows are counted per pair of scores first; placements are prefix sums over
    distinct scores.
    """
    s = scored.where(F.col(score).isNotNull()).select("id", label, group, F.col(score).cast("double").alias("score"))
    other = s.select("id", F.col(group).alias("model_b"), F.col("score").alias("score_b"))
    pair = ["model_a", "model_b"]
    counts = (s.withColumnsRenamed({group: "model_a", "score": "score_a"}).join(other, "id")
              .where("model_a < model_b").groupBy(*pair, "score_a", "score_b")
              .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))

    def below(side: str) -> DataFrame:
        """How many rows of each class score lower than each distinct score, equal ones counting half."""
        value = f"score_{side}"
        sums = counts.groupBy(*pair, value).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
        cum = bucketed_prefix_sums(sums, pair, [value], F.floor(F.col(value) * SCORE_BUCKETS), ["pos", "neg"])
        return cum.select(*pair, value, *[(F.col(f"cum_{c}") - F.col(c) / 2).alias(f"{c}_{side}") for c in ("pos", "neg")])

    placed = counts.join(below("a"), [*pair, "score_a"]).join(below("b"), [*pair, "score_b"])
    d_pos, d_neg = F.col("neg_a") - F.col("neg_b"), F.col("pos_b") - F.col("pos_a")
    sums = placed.groupBy(*pair).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        *[F.sum(F.col("pos") * F.col(f"neg_{side}")).alias(f"wins_{side}") for side in ("a", "b")],
        *[F.sum(F.col(c) * d ** power).alias(f"{c}{power}") for c, d in (("pos", d_pos), ("neg", d_neg)) for power in (1, 2)])

    def variance(c: str, other_size: str) -> Column:
        """Of the mean placement difference of a class, null for fewer than two rows."""
        n = F.col(f"n_{c}")
        spread = F.greatest(F.col(f"{c}2") - F.col(f"{c}1") * F.col(f"{c}1") / n, F.lit(0.0))
        return F.when((n > 1) & (F.col(other_size) > 0), spread / (n - 1) / n / F.col(other_size) / F.col(other_size))

    areas = [F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col(f"wins_{side}") / F.col("n_pos") / F.col("n_neg"))
             .alias(f"auc_{side}") for side in ("a", "b")]
    error = F.sqrt(variance("pos", "n_neg") + variance("neg", "n_pos"))
    found = sums.select(*pair, "n_pos", "n_neg", *areas, error.alias("std_error"))
    difference = F.col("auc_a") - F.col("auc_b")
    return found.select(*pair, "n_pos", "n_neg", "auc_a", "auc_b", difference.alias("difference"), "std_error",
                        (difference - NORMAL_95 * F.col("std_error")).alias("lower"),
                        (difference + NORMAL_95 * F.col("std_error")).alias("upper"))


def targeting_curve(scored: DataFrame, weight: str = "Fex_c", group: str = "model", label: str = "Pobre",
                    score: str = "score") -> DataFrame:
    """What an aid programme reaches if it serves the households that score above a cutoff.

    One row per group and distinct score as ``cutoff``: the number of rows reached, and by weight the share of
    all rows reached (``reached_share``), of the poor reached (``coverage``) and of the reached that
    aren't poor (``leakage``). Ratios with a zero divisor are null.
    """
    poor = F.col(label) == 1
    w = F.col(weight)
    counts = scored.where(F.col(score).isNotNull()).groupBy(group, F.col(score).cast("double").alias("cutoff")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(poor, w).otherwise(0.0)).alias("poor"),
        F.sum(F.when(poor, 0.0).otherwise(w)).alias("other")).withColumn("__order", -F.col("cutoff"))
    cum = bucketed_prefix_sums(counts, [group], ["__order"], F.floor(F.col("__order") * SCORE_BUCKETS),
                               ["n", "poor", "other"])
    totals = counts.groupBy(group).agg(F.sum("poor").alias("__poor"), F.sum("other").alias("__other"))
    reached, reached_poor, reached_other = (F.col(f"cum_{c}") - F.col(c) for c in ("n", "poor", "other"))
    return cum.join(totals, group).select(
        group, "cutoff", reached.alias("n_reached"),
        F.try_divide(reached_poor + reached_other, F.col("__poor") + F.col("__other")).alias("reached_share"),
        F.try_divide(reached_poor, F.col("__poor")).alias("coverage"),
        F.try_divide(reached_other, reached_poor + reached_other).alias("leakage"))


def pr_auc(scored: DataFrame, event: int = 0, group: str = "model", label: str = "Pobre",
           score: str = "score", weight: str | None = None) -> DataFrame:
    """Trapezoidal area under the precision-recall curve of the event class.

    The event score is ``score`` for event 1 and ``1 - score`` for event 0.
    Each distinct event score t, from highest to lowest, calls rows with
    event score >= t events and gives one (recall, precision) point; points
    are joined in increasing recall with no added point at recall 0.
    """
    s = F.col(score).cast("double")
    event_score = s if event == 1 else F.lit(1.0) - s
    counts = _score_counts(scored, -event_score, group, label, event, weight)
    bucket = F.floor(F.col("__value") * SCORE_BUCKETS)
    cum = bucketed_prefix_sums(counts, [group], ["__value"], bucket, ["pos", "neg"])
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    prev_tp, prev_fp = tp - F.col("pos"), fp - F.col("neg")
    totals = cum.groupBy(group).agg(F.sum("pos").alias("__p"))
    joined = cum.join(totals, group)
    recall = tp / F.col("__p")
    prev_recall = prev_tp / F.col("__p")
    precision = tp / (tp + fp)
    prev_precision = F.try_divide(prev_tp.cast("double"), (prev_tp + prev_fp).cast("double"))
    segment = F.when(prev_tp + prev_fp > 0, (recall - prev_recall) * (precision + prev_precision) / 2)
    area = joined.where(F.col("__p") > 0).groupBy(group).agg(F.coalesce(F.sum(segment), F.lit(0.0)).alias("pr_auc"))
    groups = counts.select(group).distinct()
    return groups.join(area, group, "left")


def training_auc_cutoff(scored: DataFrame, group: str = "model", label: str = "Pobre",
                        score: str = "score") -> DataFrame:
    """Classify rows as poor when their score exceeds their model's own ROC area."""
    auc = roc_auc(scored, group, label, score).select(group, F.col("roc_auc").alias("cutoff"))
    joined = scored.join(auc, group, "left")
    return joined.select("id", group, "cutoff", (F.col(score) > F.col("cutoff")).cast("int").alias("pobre"))


def metric_bundle(scored: DataFrame, cutoff: float = 0.5, event: int = 0, group: str = "model",
                  label: str = "Pobre", score: str = "score", predicted: str | None = None,
                  weight: str | None = None) -> DataFrame:
    """Accuracy, kappa, sensitivity, specificity, precision, recall, F1, ROC and PR areas.

    Rows count as poor when their score exceeds ``cutoff``, or as the 0/1 column ``predicted`` says.
    With ``weight``, each row stands for that many equal ones.
    """
    counts = confusion_counts(scored, 0.5 if predicted else cutoff, group, label, predicted or score, weight)
    parts = [
        accuracy_kappa(counts, group),
        sensitivity_specificity(counts, event, group),
        precision_recall_f1(counts, event, group),
        roc_auc(scored, group, label, score, weight).select(group, "roc_auc"),
        pr_auc(scored, event, group, label, score, weight),
    ]
    return reduce(lambda a, b: a.join(b, group, "left"), parts)


def transfer_by_domain(rows: DataFrame, held_out: DataFrame, domains: DataFrame, weight: str = "Fex_c",
                       label: str = "Pobre") -> DataFrame:
    """How a classifier does in each survey domain that its fit never saw.

    ``rows (Depto, <label>, <weight>)`` are all rows to score, ``held_out`` the same with their ``p_poor`` from
    the fit without their domain. Domains without such a fit keep their count and actual rate.
    """
    def rate(value: str) -> Column:
        return F.try_divide(F.sum(F.col(weight) * F.col(value)), F.sum(weight))

    actual = rows.groupBy("Depto").agg(F.count(F.lit(1)).alias("n"), rate(label).alias("actual_rate"))
    predicted = held_out.groupBy("Depto").agg(rate("p_poor").alias("predicted_rate"))
    areas = roc_auc(held_out, group="Depto", label=label, score="p_poor").select("Depto", "roc_auc")
    return (actual.join(predicted, "Depto", "left").join(areas, "Depto", "left")
            .join(domains.select("Depto", "Dominio"), "Depto", "left")
            .select("Depto", "Dominio", "n", "actual_rate", "predicted_rate", "roc_auc"))

"""Text quality by a sparse ensemble of rules over text statistics."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hogarlens.llm.tables import text_batches, written
from hogarlens.llm.words import hashed_words, text_buffers

SAMPLE = 20_000  # labelled rows that a model is fitted to, at most
TREES, DEPTH = 20, 3  # of the forest that the rules come from
PENALTY = 0.001  # lasso penalty of the rules' weights

STATISTICS = ["log_words", "word_length", "upper", "digits", "symbols", "marks", "bars", "non_ascii", "repeated",
              "line_words"]


def _bytes(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_CLASSES = np.array([
    _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789"), _bytes("#$%&*+/<=>@\\^_`{}~[]"), _bytes("!?"), _bytes("|"),
    np.arange(256) > 127, _bytes("\n"), ~_bytes(" \t\n\x0b\x0c\r")], float).T


def _statistics(texts: pa.Array) -> pa.Array:
    """The statistics of each whole text, as structs; all 0 for a text without words."""
    data, bounds = text_buffers(texts)
    found = np.zeros((len(texts), len(STATISTICS)))
    for at, words, firsts in hashed_words(texts):
        n = np.diff(firsts)
        same = np.concatenate(([0], np.cumsum(words[1:] == words[:-1]), [0]))
        same[-1] = same[-2]
        again = same[np.maximum(firsts[1:] - 1, firsts[:-1])] - same[firsts[:-1]]
        for i in range(len(n)):
            if not n[i]:
                continue
            text = data[bounds[at + i]:bounds[at + i + 1]]
            upper, digits, symbols, marks, bars, other, lines, solid = np.bincount(text, minlength=256) @ _CLASSES
            found[at + i] = (np.log1p(n[i]), solid / n[i], upper / solid, digits / solid, symbols / solid, marks / solid,
                             bars / solid, other / solid, again[i] / n[i], n[i] / (lines + 1))
    return pa.StructArray.from_arrays([pa.array(c) for c in found.T], STATISTICS)


def text_statistics(text: Column) -> Column:
    """A struct of ``STATISTICS``: shares are of all characters but white space, ``repeated`` of the words."""
    return F.arrow_udf(_statistics, ", ".join(f"{name} double" for name in STATISTICS))(text)


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions (statistic, whether it is above, threshold) and its weight."""
    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self, statistics: Column) -> Column:
        return reduce(Column.__and__, [statistics[name] > value if above else statistics[name] <= value
                                       for name, above, value in self.conditions])


@dataclass(frozen=True)
class RuleModel:
    """Probability of good quality: the logistic function of an intercept and the weights of rules that hold."""
    intercept: float
    rules: Sequence[Rule]

    def score(self, statistics: Column) -> Column:
        """The model as one Spark expression."""
        weights = [F.when(rule.holds(statistics), rule.weight).otherwise(0.0) for rule in self.rules]
        return 1 / (1 + F.exp(-reduce(Column.__add__, weights, F.lit(self.intercept))))


def tree_rules(description: str) -> list[Rule]:
    """All paths from a root to a node of the trees that ``toDebugString`` describes, without repeats."""
    path: list[tuple[str, bool, float]] = []
    found: dict[frozenset, Rule] = {}
    top = 0
    for line in description.splitlines():
        condition = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if re.match(r" *Tree \d+", line):
            path, top = [], 0
        if condition:
            top = top or len(condition[1])
            path = path[:len(condition[1]) - top] + [
                (STATISTICS[int(condition[2])], condition[3] == ">", float(condition[4]))]
            found.setdefault(frozenset(path), Rule(tuple(path)))
    return list(found.values())


def fit_rules(labelled: DataFrame, sample: int = SAMPLE) -> RuleModel:
    """Fit the ensemble to ``statistics, label`` (1 good, 0 bad; nulls are left out).

    A forest of shallow trees proposes the rules, a logistic lasso weighs them, and those without
    weight are dropped. At most ``sample`` rows are used, picked by a hash of the row. If all labels
    agree the model has no rules and gives their smoothed share; without labels it gives 0.5.
    """
    names = [F.col("statistics")[n] for n in STATISTICS]
    labelled = labelled.where("label is not null")
    n = labelled.count()
    if n > 2 * sample:  # the smallest hashes lie below this bound, so few rows are left to sort
        labelled = labelled.where(F.xxhash64("statistics", "label") < int(2**64 * (2 * sample / n) - 2**63))
    rows = written(labelled.orderBy(F.xxhash64("statistics", "label"), "label").limit(sample)
                   .select(F.col("label").cast("double").alias("label"), "statistics",
                           array_to_vector(F.array(*names)).alias("features")), "quality-sample")
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleModel(float(np.log((good + 1) / (n - good + 1))), [])
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=128, seed=1,
                                    featureSubsetStrategy="onethird").fit(rows)
    rules = tree_rules(forest.toDebugString)
    held = F.array(*[r.holds(F.col("statistics")).cast("double") for r in rules])
    active = written(rows.select("label", array_to_vector(held).alias("features")), "quality-rules")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=200).fit(active)
    weights = lasso.coefficients.toArray()
    return RuleModel(float(lasso.intercept), [Rule(r.conditions, float(w)) for r, w in zip(rules, weights) if w])


def held_out(doc_id: Column) -> Column:
    """Every third document by the checksum of its id: never used for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_documents(statistics: DataFrame, labels: DataFrame) -> RuleModel:
    """Fit to the labelled documents that are not held out; ``statistics`` has ``doc_id, statistics``."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return fit_rules(statistics.join(known, "doc_id").select("statistics", "label"))


def _written_statistics(docs: DataFrame) -> DataFrame:
    with text_batches(docs.sparkSession):
        return written(docs.select("doc_id", text_statistics(F.col("text")).alias("statistics")), "text-statistics")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``labels`` has ``doc_id, quality``. Scores come from the whole text alone. Null and empty texts
    have statistics of 0 and are scored like any other; rows with the same text get the same score.
    Null ids are never used for fitting. An empty table gives an empty result. Other columns are
    ignored.
    """
    statistics = _written_statistics(docs)
    score = fit_documents(statistics, labels).score(F.col("statistics"))
    return statistics.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text scores under 0.5; see :func:`score_documents`."""
    statistics = _written_statistics(docs)
    model = fit_documents(statistics, labels)
    return docs.where(model.score(text_statistics(F.col("text"))) >= 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every document in the folder, learned from its labels."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/labels.parquet"))

"""Runnable jobs: each reads the survey tables of one data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; jobs that write files put them in a
fresh folder under the session's checkpoint folder unless ``out_dir`` is given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hogarlens.operators import encoding as enc
from hogarlens.operators import features as fe
from hogarlens.operators import metrics as me
from hogarlens.operators import models as mo
from hogarlens.operators import neighbours as nb
from hogarlens.operators import profile as pr
from hogarlens.operators import tuning as tu
from hogarlens.session import scratch_dir
from hogarlens.sources import csv_io
from hogarlens.streaming import features as st
from hogarlens.streaming import refresh as rf
from hogarlens.sources import validation as va
from hogarlens.sources.tables import SCHEMAS, SURVEY_TABLES, SurveyTables, read_table



PREDICTION_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("pobre", T.IntegerType())])


def _train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SurveyTables(spark, data_dir)
    return fe.household_features(t.train_households, t.train_persons)


def _reused_train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table computed once and kept in the shared checkpoint folder.

    For jobs that read it several times (level lists, ranges, class sizes,
    cross products, iterative fits): each read would otherwise scan, de-duplicate
    and roll up the whole roster again. The table has one row per household, a
    small fraction of the roster it is built from.
    """
    return _train_features(spark, data_dir).checkpoint()


def _test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SurveyTables(spark, data_dir)
    return fe.household_features(t.test_households, t.test_persons, label=None)


def _pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SurveyTables(spark, data_dir)
    return fe.pooled_features(t.train_households, t.train_persons, t.test_households, t.test_persons)


def _attached(spark: SparkSession, data_dir: str) -> DataFrame:
    t = SurveyTables(spark, data_dir)
    return me.scores_attach(t.train_households, t.model_scores)


# -- household features ---------------------------------------------------------------

def household_features_train(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled feature table, written as Parquet and returned as read back."""
    out = out_dir or scratch_dir(spark, "household_features_train")
    _train_features(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def household_features_test(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unlabelled feature table, written as Parquet and returned as read back."""
    out = out_dir or scratch_dir(spark, "household_features_test")
    _test_features(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def pooled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pooled(spark, data_dir)


def max_education(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.max_education(SurveyTables(spark, data_dir).train_persons)


def child_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.child_count(SurveyTables(spark, data_dir).train_persons)


def labour_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.labour_shares(SurveyTables(spark, data_dir).train_persons)


def lone_female_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.lone_female_head(SurveyTables(spark, data_dir).train_persons, mode="running")


def lone_female_head_household(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.lone_female_head(SurveyTables(spark, data_dir).train_persons, mode="household")


# -- descriptive statistics ------------------------------------------------------------

def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.profile_numeric(_pooled(spark, data_dir).checkpoint())


def profile_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.profile_numeric(_pooled(spark, data_dir), approx=True)


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.profile_categorical(_pooled(spark, data_dir))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.profile_missing(_pooled(spark, data_dir))


def summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.summary_table(_pooled(spark, data_dir))


def recode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.recode_labels(_train_features(spark, data_dir))


def counts_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.counts_by_class(pr.recode_labels(_train_features(spark, data_dir)))


def histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.histogram_by_class(_reused_train_features(spark, data_dir))


def descriptive_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The class-split report table, written as Parquet and returned as read back."""
    out = out_dir or scratch_dir(spark, "descriptive_report")
    pr.descriptive_report(_reused_train_features(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features of the unlabelled households differ from those of the labelled ones."""
    return pr.sample_shift(_train_features(spark, data_dir), _test_features(spark, data_dir))


# -- encodings -------------------------------------------------------------------------

def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.category_levels(_train_features(spark, data_dir))


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _reused_train_features(spark, data_dir)
    levels = enc.fit_levels(train)
    both = (train.select(F.lit("train").alias("split"), "id", "max_education", "tenure")
            .unionByName(_test_features(spark, data_dir)
                         .select(F.lit("test").alias("split"), "id", "max_education", "tenure")))
    return enc.ordinal_encode(both, levels).select("split", "id", "education_pos", "tenure_pos")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    hh = SurveyTables(spark, data_dir).train_households.select("id", "Pobre")
    return enc.label_encode(hh)


def design_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model matrix; the number of incomplete rows it leaves out is written to ``dropped_rows``."""
    dm = enc.design_matrix(_reused_train_features(spark, data_dir))
    out = out_dir or scratch_dir(spark, "design_matrix")
    dm.incomplete.agg(F.count("*").alias("n_dropped")).write.mode("overwrite").parquet(f"{out}/dropped_rows")
    return dm.frame


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    dm = enc.design_matrix(_reused_train_features(spark, data_dir), keep_features=True)
    scaler = enc.fit_standardizer(dm.frame)
    return scaler.transform(dm.frame).select(
        "id", "lone_female_head", *[f"z_{c}" for c in fe.NUMERIC])


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    dm = enc.design_matrix(_reused_train_features(spark, data_dir))
    return enc.stratified_folds(dm.frame)


# -- outside scores and metrics --------------------------------------------------------

def scores_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attached(spark, data_dir)


def threshold_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.classify_scores(SurveyTables(spark, data_dir).model_scores, cutoff=0.5)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.confusion_matrix(me.confusion_counts(_attached(spark, data_dir)))


def confusion_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.confusion_statistics(me.confusion_counts(_attached(spark, data_dir)), event=0)


def accuracy_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.accuracy_kappa(me.confusion_counts(_attached(spark, data_dir)))


def sensitivity_specificity(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.sensitivity_specificity(me.confusion_counts(_attached(spark, data_dir)), event=0)


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.precision_recall_f1(me.confusion_counts(_attached(spark, data_dir)), event=0)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.roc_auc(_attached(spark, data_dir))


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.roc_auc_approx(_attached(spark, data_dir))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.pr_auc(_attached(spark, data_dir), event=0)


def metric_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.metric_bundle(_attached(spark, data_dir), event=0)


def training_auc_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.training_auc_cutoff(_attached(spark, data_dir))


# -- ingest, de-duplication and export --------------------------------------------------

def roster_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct roster rows with copy counts, written as Parquet and read back."""
    t = SurveyTables(spark, data_dir)
    out = out_dir or scratch_dir(spark, "roster_dedup")
    va.roster_dedup(t.train_persons, t.test_persons).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def survey_ingest_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rule counts of the four survey tables; failing rows go to a quarantine table."""
    out = out_dir or scratch_dir(spark, "survey_ingest_validation")
    tables = {name: read_table(spark, data_dir, name) for name in SURVEY_TABLES}
    _, quarantine = va.validate_survey(tables)
    quarantine.write.mode("overwrite").partitionBy("table_name").parquet(f"{out}/quarantine")
    # Counting the written quarantine (failing rows only) spares a second pass over the tables.
    counts = va.counts_from_quarantine(spark.read.schema(quarantine.schema).parquet(f"{out}/quarantine"))
    counts.write.mode("overwrite").parquet(f"{out}/rule_counts")
    return spark.read.parquet(f"{out}/rule_counts")


def survey_csv_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four survey tables as headed CSV, read them back typed, count what came back."""
    out = out_dir or scratch_dir(spark, "survey_csv_ingest")
    parts = []
    for name in SURVEY_TABLES:
        path = f"{out}/{name}"
        csv_io.write_csv(read_table(spark, data_dir, name), path)
        back = csv_io.read_csv(spark, path, SCHEMAS[name])
        parts.append(csv_io.ingest_counts(back, name, SCHEMAS[name]))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def prediction_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outside accuracy-tuned predictions written as ``id,pobre`` CSV and read back."""
    out = out_dir or scratch_dir(spark, "prediction_csv_export")
    scores = SurveyTables(spark, data_dir).model_scores.where(
        (F.col("model") == "enet_acc") & F.col("score").isNotNull())
    preds = me.classify_scores(scores, cutoff=0.5).select("id", "pobre")
    csv_io.write_csv(preds, out)
    return csv_io.read_csv(spark, out, PREDICTION_SCHEMA, keep_corrupt=False)


# -- models ------------------------------------------------------------------------------

# Elastic-net setting chosen by the accuracy-tuned search: lasso mix and the
# grid strength 10^(-25/9), about 0.00167.
CHOSEN_ALPHA = 1.0
CHOSEN_LAMBDA = 10 ** (-25 / 9)


def _design(spark: SparkSession, data_dir: str, keep_features: bool = False) -> enc.DesignMatrix:
    return enc.design_matrix(_reused_train_features(spark, data_dir), keep_features=keep_features)


def _feature_groups(terms: list[str]) -> dict[str, list[str]]:
    groups = {}
    for f in fe.FEATURES:
        if f in fe.CATEGORICAL:
            groups[f] = [t for t in terms if t.startswith(f"{f}_")]
        else:
            groups[f] = [f]
    return groups


def linear_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    dm = _design(spark, data_dir)
    return mo.linear_probability(spark, dm.frame, dm.terms)


def stepwise_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    dm = _design(spark, data_dir)
    return mo.stepwise_forward(spark, dm.frame, dm.terms, _feature_groups(dm.terms))


def _chosen_setting_fit(spark: SparkSession, data_dir: str) -> tuple[dict[str, list[int]], mo.LogitFit]:
    """The elastic net at the chosen setting, fitted on all labelled households, and the levels it was fitted with."""
    dm = _design(spark, data_dir)
    cp = mo.cross_products(dm.frame, len(dm.terms))[None]
    return dm.levels, mo.fit_logit(mo.compress(dm.frame), len(dm.terms), cp.sample_sd(), CHOSEN_LAMBDA, CHOSEN_ALPHA)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    dm = _design(spark, data_dir)
    return mo.logistic_regression(spark, dm.frame, dm.terms)


def elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    dm = _design(spark, data_dir)
    return mo.elastic_net(spark, dm.frame, dm.terms, CHOSEN_LAMBDA, CHOSEN_ALPHA)


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree on education (categorical), children and contributor share; leaf and poor share per row."""
    train = _reused_train_features(spark, data_dir)
    levels = enc.fit_levels(train)["max_education"]
    rows = train.where(F.col("max_education").isNotNull() & F.col("n_children").isNotNull()
                       & F.col("contributor_share").isNotNull())
    rows = rows.select("id", "lone_female_head", "Pobre",
                       mo.nominal(enc.position_of("max_education", levels) - 1, "education_idx", levels),
                       F.col("n_children").cast("double").alias("n_children"),
                       F.col("contributor_share")).distinct()
    model, data = mo.decision_tree(rows, ["education_idx", "n_children", "contributor_share"])
    leaves = mo.tree_leaves(model, scratch_dir(spark, "decision_tree"))
    return mo.tree_scores(model, data, leaves).select("id", "lone_female_head", "leaf", "p_poor")


# -- neighbours and oversampling ---------------------------------------------------------

def _ordinal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, flag, Pobre, v) of complete labelled rows, codes as positions in the train levels."""
    train = _reused_train_features(spark, data_dir)
    levels = enc.fit_levels(train)
    dm = enc.design_matrix(train, levels, keep_features=True)
    coded = enc.ordinal_encode(dm.frame, levels)
    return nb.ordinal_vector(coded)


def _minority(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("Pobre") == nb.minority_label(nb.class_sizes(rows)))


def minority_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.long_neighbours(nb.neighbour_lists(_minority(_ordinal_rows(spark, data_dir)), k=5))


def minority_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _minority(_ordinal_rows(spark, data_dir))
    return nb.long_neighbours(nb.neighbour_lists(rows, k=5, exact=False))


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.smote(_ordinal_rows(spark, data_dir), k=5, seed=123)


def smote_within_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Class sizes of each fold's training part after oversampling that part alone."""
    rows = _ordinal_rows(spark, data_dir)
    folds = enc.stratified_folds(rows.select("id", "Pobre"), k=k)
    parts = nb.smote_by_fold(rows.join(folds.select("id", "fold"), "id").checkpoint(), k=5, seed=123)
    return reduce(DataFrame.unionByName, [
        part.groupBy("class", "is_synthetic").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(fold).alias("fold"), "class", "is_synthetic", "n") for fold, part in parts.items()])


def smote_knn_within_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The neighbour lists that oversampling uses when each fold is held out, with the folds of both ends.

    The rarer label is that of the rows left for training (0 if both are equally frequent).
    """
    rows = _ordinal_rows(spark, data_dir)
    folds = enc.stratified_folds(rows.select("id", "Pobre"), k=k).select("id", "fold").checkpoint()
    tagged = rows.join(folds, "id").checkpoint()
    sizes = {(r["fold"], r["Pobre"]): r["count"] for r in tagged.groupBy("fold", "Pobre").count().collect()}

    rare = {}
    for fold in range(1, k + 1):
        left = {label: sum(n for (f, c), n in sizes.items() if f != fold and c == label) for label in (0, 1)}
        rare[fold] = 1 if left[1] < left[0] else 0
    searches = {label: nb.neighbour_lists(tagged.where(F.col("Pobre") == label), k=5, decimals=9).checkpoint()
                for label in set(rare.values())}
    lists = reduce(DataFrame.unionByName, [
        nb.long_neighbours(nb.leaving_out(searches[label], fold)).select(F.lit(fold).alias("fold"), "*")
        for fold, label in rare.items()])
    own = folds.withColumnRenamed("fold", "own_fold")
    other = folds.select(F.col("id").alias("neighbour_id"), F.col("fold").alias("neighbour_fold"))
    return lists.join(own, "id").join(other, "neighbour_id").select(
        "fold", "id", "lone_female_head", "own_fold", "rank", "neighbour_id", "neighbour_flag", "neighbour_fold",
        "distance")


# -- tuning and scoring ------------------------------------------------------------------

def _enet_search(spark: SparkSession, data_dir: str, grid: list[tuple[float, float]]):
    dm = _design(spark, data_dir)
    cv = tu.prepare(dm.frame, len(dm.terms))
    fits = tu.fit_grid(cv, grid)
    return dm, cv, tu.coefficient_frame(spark, fits)


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold accuracy and kappa of the elastic-net logit over the 30-point grid."""
    _, cv, coefs = _enet_search(spark, data_dir, tu.accuracy_grid())
    return tu.summarise(tu.fold_metrics(tu.held_out_vectors(cv, coefs))).select(
        "alpha", "lambda", "accuracy_mean", "accuracy_sd", "kappa_mean", "kappa_sd")


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, cv, coefs = _enet_search(spark, data_dir, tu.accuracy_grid())
    return tu.out_of_fold(cv, coefs).select("alpha", "lambda", "id", "lone_female_head", "fold", "p_poor", "predicted")


def enet_cv_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold coefficients and held-out scores of the 30-point search, written as one table and read back."""
    dm = _design(spark, data_dir)
    cv = tu.prepare(dm.frame, len(dm.terms))
    coefs = tu.coefficient_frame(spark, tu.fit_grid(cv, tu.accuracy_grid()))
    terms = F.array(*[F.lit(t) for t in [mo.INTERCEPT, *dm.terms]])
    estimates = F.concat(F.array("intercept"), "coefs")
    coefficients = coefs.select("alpha", "lambda", "fold", F.inline(F.arrays_zip(
        terms.alias("term"), estimates.alias("estimate")))).withColumn("kind", F.lit("coefficient"))
    scores = tu.out_of_fold(cv, coefs).withColumn("kind", F.lit("score"))
    out = out_dir or scratch_dir(spark, "enet_cv_search")
    coefficients.unionByName(scores, allowMissingColumns=True).select(
        "kind", "alpha", "lambda", "fold", "term", "estimate", "id", "lone_female_head", "p_poor").write.parquet(out)
    return spark.read.parquet(out)


def enet_cv_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine cross-validated metrics of every grid point of both elastic-net searches."""
    dm = _design(spark, data_dir)
    cv = tu.prepare(dm.frame, len(dm.terms))

    def search(name: str, grid: list[tuple[float, float]]) -> DataFrame:
        held_out = tu.held_out_vectors(cv, tu.coefficient_frame(spark, tu.fit_grid(cv, grid)))
        return tu.all_metrics(held_out).select(F.lit(name).alias("search"), "*")

    return search("accuracy", tu.accuracy_grid()).unionByName(search("specificity", tu.specificity_grid()))


def _chosen_enet(spark: SparkSession, data_dir: str, grid=None, metric: str = "accuracy_mean"):
    dm, cv, coefs = _enet_search(spark, data_dir, grid or tu.accuracy_grid())
    summary = tu.summarise(tu.fold_metrics(tu.held_out_vectors(cv, coefs), event=0))
    best = tu.choose(summary, metric)
    fit = tu.refit(cv, best["alpha"], best["lambda"])
    return dm, cv, summary, best, fit


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, best, fit = _chosen_enet(spark, data_dir)
    return spark.createDataFrame([(best["alpha"], best["lambda"], best["accuracy_mean"], tu.n_terms(fit))],
                                 "alpha double, lambda double, accuracy_mean double, n_terms int")


def _score_test(spark: SparkSession, data_dir: str, dm: enc.DesignMatrix, fit) -> DataFrame:
    test = _test_features(spark, data_dir).withColumn("features", enc.design_array(dm.levels))
    return tu.score_rows(test, fit, enc.complete_rows(test))


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    dm, _, _, _, fit = _chosen_enet(spark, data_dir)
    return _score_test(spark, data_dir, dm, fit).select("id", "p_poor")


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    dm, _, _, _, fit = _chosen_enet(spark, data_dir)
    scored = _score_test(spark, data_dir, dm, fit)
    return scored.select("id", (F.col("p_poor") > 0.5).cast("int").alias("pobre"))


# -- streams and incremental refresh -----------------------------------------------------

def streaming_household_features(spark: SparkSession, households_dir: str, persons_dir: str,
                                 state_dir: str | None = None, files_per_trigger: int | None = 1) -> DataFrame:
    """Labelled features built from household and roster delivery folders read as streams."""
    stream = st.labelled_feature_stream(spark, state_dir or scratch_dir(spark, "streaming_household_features"))
    stream.run(households_dir, persons_dir, files_per_trigger)
    return stream.features()


def streaming_test_scoring(spark: SparkSession, data_dir: str, households_dir: str, persons_dir: str,
                           state_dir: str | None = None, files_per_trigger: int | None = 1) -> DataFrame:
    """Score streamed test households with an elastic net fitted once, before the stream
    starts, on the labelled households of ``data_dir``."""
    levels, fit = _chosen_setting_fit(spark, data_dir)

    def scorer(feats: DataFrame) -> DataFrame:
        coded = feats.withColumn("features", enc.design_array(levels))
        p = F.when(enc.complete_rows(coded), fit.probability())
        return coded.select("id", (p > 0.5).cast("int").alias("pobre"))

    stream = st.unlabelled_feature_stream(spark, state_dir or scratch_dir(spark, "streaming_test_scoring"), scorer)
    stream.run(households_dir, persons_dir, files_per_trigger)
    return stream.predictions()


def incremental_feature_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Labelled feature table maintained delivery day by delivery day, resumable after a stop."""
    t = SurveyTables(spark, data_dir)
    out = target or scratch_dir(spark, "incremental_feature_refresh")
    rf.refresh(spark, t.train_households, t.train_persons, out)
    return rf.current_table(spark, out)


def leave_one_out_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact leave-one-out accuracy and squared error of the linear probability classifier."""
    dm = _design(spark, data_dir)
    return mo.leave_one_out_linear(dm.frame, dm.terms)


def weighted_poverty_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expansion-weighted poverty rate of the labelled households per survey domain."""
    t = SurveyTables(spark, data_dir)
    return pr.weighted_poverty_by_domain(t.train_households, t.survey_domains)


def poverty_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated poverty rate of the unlabelled households per survey domain, from the elastic net's probabilities.

    A household with several heads counts once, with the mean of its complete rows.
    """
    levels, fit = _chosen_setting_fit(spark, data_dir)
    coded = _test_features(spark, data_dir).withColumn("features", enc.design_array(levels))
    p = F.when(enc.complete_rows(coded), fit.probability())
    t = SurveyTables(spark, data_dir)
    return pr.estimated_poverty_by_domain(t.test_households, coded.groupBy("id").agg(F.avg(p).alias("p_poor")),
                                          t.survey_domains)


def auc_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one outside model ranks households better than another: difference of areas and its interval."""
    return me.auc_difference(_attached(spark, data_dir))


def targeting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach, coverage and leakage of an aid programme for every cutoff of each outside model."""
    t = SurveyTables(spark, data_dir)
    return me.targeting_curve(me.scores_attach(t.train_households, t.model_scores, keep=("Fex_c",)))


def domain_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the elastic net does in each survey domain when it is fitted on all others."""
    dm = _design(spark, data_dir)
    t = SurveyTables(spark, data_dir)
    places = t.train_households.select("id", F.col("Depto").alias("fold"), "Fex_c")
    cv = tu.with_folds(dm.frame.join(places, "id").checkpoint(), len(dm.terms))
    coefs = tu.coefficient_frame(spark, tu.fit_each_left_out(cv, CHOSEN_ALPHA, CHOSEN_LAMBDA))
    held_out = cv.rows.join(F.broadcast(coefs), "fold").withColumn("p_poor", tu.probability_of(cv.p))
    return me.transfer_by_domain(cv.rows.withColumnRenamed("fold", "Depto"),
                                 held_out.withColumnRenamed("fold", "Depto").checkpoint(), t.survey_domains)

"""Prediction files of the oversampled logit and of the tree with a learned cutoff."""

import os

import pytest

from hogarlens.plans import predictions as pp


@pytest.mark.parametrize("job, steps", [(pp.smote_logit_predictions, "cv_accuracy"), (pp.tree_auc_cutoff_predictions, "cutoff")])
def test_predictions_cover_every_test_household(spark, data_root, scratch, job, steps):
    folder = os.path.join(data_root, "sf0.001")
    found = {r["pobre"]: r["count"] for r in job(spark, folder, scratch + "/out").groupBy("pobre").count().collect()}
    assert sum(found.values()) == pp.feature_tables(spark, folder)[1].count()
    assert found[0] > found[1] > 0
    values = [v for r in spark.read.parquet(f"{scratch}/out/{steps}").collect() for v in r]
    assert values and all(0 < v <= 5 for v in values)

"""Household-survey analytics and poverty classification on Spark.

The library turns a household living-conditions survey (one dwelling table and
one roster table per sample) into household poverty features, profiles and
compares them by class, rebalances the rare class with distributed SMOTE,
fits and tunes MLlib classifiers, evaluates scores and writes predictions.

Every public function takes and returns Spark DataFrames (or small result
objects holding DataFrames and bounded summaries); nothing row-sized is
collected to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

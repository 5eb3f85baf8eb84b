"""SQL statements of what the relational jobs return, used to check them.

The ``.sql`` files beside this module are written in portable SQL over the
survey tables registered as views under their own names (``train_households``
and so on). They spell out the definitions literally (a running window for the
roster-order flag, mid-ranks for the ROC area, pairwise-free but plain
cumulative sums for curves) and serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

from hogarlens.sources.tables import SCHEMAS, SURVEY_TABLES

_HERE = Path(__file__).parent
_SOURCES = _HERE.parent / "sources"


def sql_text(name: str) -> str:
    path = _HERE / f"{name}.sql"
    if not path.exists():
        path = _SOURCES / f"{name}.sql"
    return path.read_text()


def csv_round_trip() -> str:
    """Row and null counts a lossless CSV round trip must reproduce, and no bad lines."""
    parts = []
    for t in SURVEY_TABLES:
        nulls = " + ".join(f"count(*) - count({f.name})" for f in SCHEMAS[t].fields)
        parts.append(f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, "
                     f"CAST({nulls} AS BIGINT) AS n_nulls, CAST(0 AS BIGINT) AS n_bad FROM {t}")
    return "\nUNION ALL\n".join(parts)


def _strip(sql: str) -> str:
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def features(sample: str = "train") -> str:
    """Feature query of the ``train`` or ``test`` sample, or ``pooled`` (six features only)."""
    body = _strip(sql_text("household_features"))
    if sample == "pooled":
        hh = ("(SELECT id, Nper, P5010, P5090 FROM train_households "
              "UNION ALL SELECT id, Nper, P5010, P5090 FROM test_households)")
        persons = "(SELECT * FROM train_persons UNION ALL SELECT * FROM test_persons)"
        inner = body.format(households=hh, persons=persons, label_select="")
        return ("SELECT max_education, crowding, contributor_share, n_children, lone_female_head, tenure "
                f"FROM ({inner}) pooled")
    label = "\n       CAST(h.Pobre AS INTEGER) AS Pobre," if sample == "train" else ""
    return body.format(households=f"{sample}_households", persons=f"{sample}_persons", label_select=label)


def attached() -> str:
    return _strip(sql_text("scores_attach"))


def cells() -> str:
    return _strip(sql_text("confusion_cells")).format(attached=attached())


def roc() -> str:
    return _strip(sql_text("roc_auc")).format(attached=attached())


def pr() -> str:
    return _strip(sql_text("pr_auc")).format(attached=attached())


def query(name: str) -> str | None:
    """Checking SQL of a named query, or None where the result has no SQL statement."""
    simple = {"max_education", "child_count", "labour_shares", "lone_female_head",
              "lone_female_head_household", "scores_attach", "threshold_classify", "label_encode",
              "roster_dedup", "prediction_csv_export", "weighted_poverty_by_domain"}
    if name in simple:
        return _strip(sql_text(name))
    if name in {"household_features_train", "streaming_household_features", "incremental_feature_refresh"}:
        return features("train")
    if name == "household_features_test":
        return features("test")
    if name == "pooled_features":
        return features("pooled")
    if name in {"profile_numeric", "summary_table", "profile_missing", "profile_categorical"}:
        return _strip(sql_text(name)).format(features=f"({features('pooled')})")
    if name == "recode_labels":
        return _strip(sql_text(name)).format(features=f"({features('train')})")
    if name == "counts_by_class":
        return _strip(sql_text(name)).format(recoded=query("recode_labels"))
    if name == "histogram_by_class":
        return _strip(sql_text(name)).format(features=f"({features('train')})")
    if name in {"category_levels", "standardize"}:
        return _strip(sql_text(name)).format(features=f"({features('train')})")
    if name == "train_test_shift":
        return _strip(sql_text(name)).format(train=features("train"), test=features("test"))
    if name == "minority_knn":
        return _strip(sql_text(name)).format(features=f"({features('train')})", levels=query("category_levels"))
    if name == "ordinal_encode":
        return _strip(sql_text(name)).format(levels=query("category_levels"), train=features("train"),
                                            test=features("test"))
    if name == "descriptive_report":
        return _strip(sql_text(name)).format(counts=query("counts_by_class"),
                                            histogram=query("histogram_by_class"))
    if name == "survey_ingest_validation":
        body = _strip(sql_text(name))
        return "\nUNION ALL\n".join(f"SELECT * FROM ({body.format(sample=s)}) v_{s}" for s in ("train", "test"))
    if name == "survey_csv_ingest":
        return csv_round_trip()
    if name in {"confusion_matrix", "accuracy_kappa", "sensitivity_specificity", "precision_recall_f1"}:
        return _strip(sql_text(name)).format(cells=cells())
    if name in {"auc_difference", "targeting_curve"}:
        return _strip(sql_text(name)).format(attached=attached())
    if name == "roc_auc":
        return roc()
    if name == "pr_auc":
        return pr()
    if name == "training_auc_cutoff":
        return _strip(sql_text(name)).format(attached=attached(), roc=roc())
    if name == "metric_bundle":
        return _strip(sql_text(name)).format(
            accuracy_kappa=query("accuracy_kappa"), sensitivity_specificity=query("sensitivity_specificity"),
            precision_recall_f1=query("precision_recall_f1"), roc=roc(), pr=pr())
    return None

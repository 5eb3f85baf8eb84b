-- Scores classified against their own model's ROC area as cutoff.
WITH sa AS ({attached}), auc AS ({roc})
SELECT sa.id, sa.model, auc.roc_auc AS cutoff, CAST(sa.score > auc.roc_auc AS INTEGER) AS pobre
FROM sa LEFT JOIN auc USING (model)

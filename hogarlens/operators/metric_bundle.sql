-- All classification metrics of each outside model in one row.
SELECT ak.model, ak.accuracy, ak.kappa, ss.sensitivity, ss.specificity, prf.precision, prf.recall, prf.f1,
       roc.roc_auc, pr.pr_auc
FROM ({accuracy_kappa}) ak
LEFT JOIN ({sensitivity_specificity}) ss USING (model)
LEFT JOIN ({precision_recall_f1}) prf USING (model)
LEFT JOIN ({roc}) roc USING (model)
LEFT JOIN ({pr}) pr USING (model)

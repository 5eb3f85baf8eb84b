-- Class-split level counts and numeric histograms in one table.
SELECT feature, level, CAST(NULL AS INTEGER) AS bin, CAST(NULL AS DOUBLE) AS lo, CAST(NULL AS DOUBLE) AS hi,
       Pobre, n
FROM ({counts})
UNION ALL
SELECT feature, CAST(NULL AS VARCHAR), bin, lo, hi, Pobre, n FROM ({histogram})

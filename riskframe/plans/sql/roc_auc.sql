WITH s AS (
    SELECT TARGET, CASE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) IS NULL OR (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) IS NULL THEN NULL WHEN (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) = 0 THEN CASE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) < 0 THEN '-inf'::DOUBLE ELSE NULL END ELSE (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) / (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) END AS score FROM application_train
),
g AS (
    SELECT score, count_if(TARGET = 1) AS pos, count_if(TARGET = 0) AS neg
    FROM s WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY score
),
r AS (
    SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM g
)
SELECT sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM r

WITH s AS (
    SELECT TARGET, CASE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) IS NULL OR (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) IS NULL THEN NULL WHEN (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) = 0 THEN CASE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) < 0 THEN '-inf'::DOUBLE ELSE NULL END ELSE (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) / (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) END AS score FROM application_train
),
g AS (
    SELECT score, count_if(TARGET = 1) AS pos, count_if(TARGET = 0) AS neg
    FROM s WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY score
),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM g)
SELECT 'inf'::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr FROM t WHERE p > 0 AND n > 0
UNION ALL
SELECT g.score AS threshold,
    sum(g.neg) OVER (ORDER BY g.score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / t.n AS fpr,
    sum(g.pos) OVER (ORDER BY g.score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / t.p AS tpr
FROM g, t WHERE t.p > 0 AND t.n > 0

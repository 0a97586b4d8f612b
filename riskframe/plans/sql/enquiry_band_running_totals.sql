WITH v AS (
    SELECT TARGET, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR::DOUBLE) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR::DOUBLE END AS y FROM application_train
),
banded AS (
    SELECT TARGET, CASE WHEN y < 2 THEN '0-2' WHEN y < 4 THEN '2-4' WHEN y < 6 THEN '4-6' WHEN y < 50 THEN '6+' END AS band
    FROM v WHERE y IS NOT NULL
),
counts AS (SELECT TARGET, band, count(*) AS n FROM banded WHERE band IS NOT NULL GROUP BY TARGET, band),
grid AS (
    SELECT t.TARGET, b.band, b.pos, b.bound
    FROM (VALUES (0), (1)) t(TARGET)
    CROSS JOIN (VALUES ('0-2', 1, 2), ('2-4', 2, 4), ('4-6', 3, 6), ('6+', 4, 50)) b(band, pos, bound)
)
SELECT g.TARGET::INTEGER AS TARGET, g.bound::INTEGER AS bound,
    (sum(coalesce(c.n, 0)) OVER (PARTITION BY g.TARGET ORDER BY g.pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS total
FROM grid g LEFT JOIN counts c ON c.TARGET = g.TARGET AND c.band = g.band

WITH v AS (
    SELECT * FROM (
    SELECT 'AMT_CREDIT' AS col, TARGET, CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END AS x FROM application_train
    UNION ALL
    SELECT 'AMT_GOODS_PRICE' AS col, TARGET, CASE WHEN isnan(AMT_GOODS_PRICE::DOUBLE) THEN NULL ELSE AMT_GOODS_PRICE::DOUBLE END AS x FROM application_train
    UNION ALL
    SELECT 'AMT_ANNUITY' AS col, TARGET, CASE WHEN isnan(AMT_ANNUITY::DOUBLE) THEN NULL ELSE AMT_ANNUITY::DOUBLE END AS x FROM application_train
    ) WHERE x IS NOT NULL
),
s AS (
    SELECT col, TARGET, count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd
    FROM v GROUP BY col, TARGET
    HAVING count(*) >= 2 AND stddev_samp(x) > 0
),
h AS (SELECT *, sd * pow(n::DOUBLE, -0.2) AS h FROM s),
grid AS (
    SELECT col, TARGET, n, h, point, lo - 3 * h + point * (hi - lo + 6 * h) / 99 AS gx
    FROM (SELECT *, unnest(range(0, 100)) AS point FROM h)
)
SELECT grid.col AS "column", grid.TARGET, grid.point::INTEGER AS point, grid.gx AS x,
    sum(exp(-0.5 * ((grid.gx - v.x) / grid.h) * ((grid.gx - v.x) / grid.h))) / sqrt(2 * pi()) / (grid.n * grid.h) AS density
FROM grid JOIN v ON v.col = grid.col AND v.TARGET = grid.TARGET
GROUP BY grid.col, grid.TARGET, grid.point, grid.gx, grid.n, grid.h

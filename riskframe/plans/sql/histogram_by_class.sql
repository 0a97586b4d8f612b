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
    SELECT col, TARGET, count(*) AS n, min(x) AS lo, max(x) AS hi,
        quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM v GROUP BY col, TARGET
),
k AS (
    SELECT *, greatest(1, CASE WHEN hi = lo THEN 1
        WHEN iqr > 0 THEN least(50, ceil((hi - lo) / (2 * iqr * pow(n::DOUBLE, -1.0 / 3))))
        ELSE least(50, floor(sqrt(n::DOUBLE))) END)::INTEGER AS k
    FROM s
),
kw AS (SELECT *, (hi - lo) / k AS w FROM k),
binned AS (
    SELECT v.col, v.TARGET, CASE WHEN kw.w = 0 THEN 0 ELSE least(floor((v.x - kw.lo) / kw.w)::INTEGER, kw.k - 1) END AS bin
    FROM v JOIN kw ON v.col = kw.col AND v.TARGET = kw.TARGET
),
c AS (SELECT col, TARGET, bin, count(*) AS cnt FROM binned GROUP BY ALL),
grid AS (SELECT col, TARGET, n, lo, hi, w, k, unnest(range(0, k)) AS bin FROM kw)
SELECT grid.col AS "column", grid.TARGET, grid.bin::INTEGER AS bin,
    grid.lo + grid.bin * grid.w AS bin_lo,
    CASE WHEN grid.bin = grid.k - 1 THEN grid.hi ELSE grid.lo + (grid.bin + 1) * grid.w END AS bin_hi,
    coalesce(c.cnt, 0)::BIGINT AS n,
    CASE WHEN grid.w > 0 THEN coalesce(c.cnt, 0) / (grid.n * grid.w) END AS density
FROM grid LEFT JOIN c ON c.col = grid.col AND c.TARGET = grid.TARGET AND c.bin = grid.bin

WITH bureau_rollup AS (
    SELECT SK_ID_CURR,
        count_if(CREDIT_ACTIVE = 'Active') AS NUMBER_OF_ACTIVE_CREDIT_BUREAU,
        coalesce(sum(CASE WHEN isnan(AMT_CREDIT_SUM::DOUBLE) THEN NULL ELSE AMT_CREDIT_SUM::DOUBLE END), 0) AS TOTAL_CUSTOMER_CREDIT_BUREAU,
        coalesce(sum(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT::DOUBLE) THEN NULL ELSE AMT_CREDIT_SUM_DEBT::DOUBLE END), 0) AS TOTAL_CUSTOMER_DEBT_BUREAU,
        coalesce(sum(CASE WHEN isnan(AMT_CREDIT_SUM_LIMIT::DOUBLE) THEN NULL ELSE AMT_CREDIT_SUM_LIMIT::DOUBLE END), 0) AS TOTAL_CUSTOMER_LIMIT_BUREAU,
        count(SK_ID_BUREAU) AS NUMBER_OF_PREVIOUS_CREDIT_BUREAU
    FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
)
SELECT k.SK_ID_CURR,
    (coalesce(b.NUMBER_OF_ACTIVE_CREDIT_BUREAU, 0))::BIGINT AS NUMBER_OF_ACTIVE_CREDIT_BUREAU,
    (coalesce(b.TOTAL_CUSTOMER_CREDIT_BUREAU, 0))::DOUBLE AS TOTAL_CUSTOMER_CREDIT_BUREAU,
    (coalesce(b.TOTAL_CUSTOMER_DEBT_BUREAU, 0))::DOUBLE AS TOTAL_CUSTOMER_DEBT_BUREAU,
    (coalesce(b.TOTAL_CUSTOMER_LIMIT_BUREAU, 0))::DOUBLE AS TOTAL_CUSTOMER_LIMIT_BUREAU,
    (coalesce(b.NUMBER_OF_PREVIOUS_CREDIT_BUREAU, 0))::BIGINT AS NUMBER_OF_PREVIOUS_CREDIT_BUREAU
FROM application_train k
LEFT JOIN bureau_rollup b ON b.SK_ID_CURR = k.SK_ID_CURR

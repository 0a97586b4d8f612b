WITH previous_rollup AS (
    SELECT SK_ID_CURR,
        count_if(NAME_CONTRACT_STATUS = 'Approved') AS COUNT_OF_APPROVED_APPLS,
        count(SK_ID_PREV) AS NUMBER_OF_PREVIOUS_APPLS,
        coalesce(sum(CASE WHEN isnan(AMT_ANNUITY::DOUBLE) THEN NULL ELSE AMT_ANNUITY::DOUBLE END), 0) AS TOTAL_ANNUITY_APPLS,
        coalesce(sum(CASE WHEN isnan(AMT_APPLICATION::DOUBLE) THEN NULL ELSE AMT_APPLICATION::DOUBLE END), 0) AS TOTAL_APPLS,
        coalesce(sum(CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END), 0) AS TOTAL_CREDIT_APPLS
    FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
)
SELECT k.SK_ID_CURR,
    (coalesce(v.COUNT_OF_APPROVED_APPLS, 0))::BIGINT AS COUNT_OF_APPROVED_APPLS,
    (coalesce(v.NUMBER_OF_PREVIOUS_APPLS, 0))::BIGINT AS NUMBER_OF_PREVIOUS_APPLS,
    (coalesce(v.TOTAL_ANNUITY_APPLS, 0))::DOUBLE AS TOTAL_ANNUITY_APPLS,
    (coalesce(v.TOTAL_APPLS, 0))::DOUBLE AS TOTAL_APPLS,
    (coalesce(v.TOTAL_CREDIT_APPLS, 0))::DOUBLE AS TOTAL_CREDIT_APPLS
FROM application_train k
LEFT JOIN previous_rollup v ON v.SK_ID_CURR = k.SK_ID_CURR

SELECT TARGET, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR::DOUBLE) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR::DOUBLE END AS AMT_REQ_CREDIT_BUREAU_YEAR, count(*)::BIGINT AS counts
FROM application_train WHERE (CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR::DOUBLE) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR::DOUBLE END) IS NOT NULL GROUP BY 1, 2

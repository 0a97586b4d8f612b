SELECT SK_ID_CURR,
    CASE WHEN (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) > (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) THEN 1 ELSE 0 END::INTEGER AS INCOME_GT_CREDIT_FLAG,
    CASE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) IS NULL OR (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) IS NULL THEN NULL WHEN (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) = 0 THEN CASE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) < 0 THEN '-inf'::DOUBLE ELSE NULL END ELSE (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) / (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) END AS CREDIT_INCOME_PERCENT,
    CASE WHEN (CASE WHEN isnan(AMT_ANNUITY::DOUBLE) THEN NULL ELSE AMT_ANNUITY::DOUBLE END) IS NULL OR (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) IS NULL THEN NULL WHEN (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) = 0 THEN CASE WHEN (CASE WHEN isnan(AMT_ANNUITY::DOUBLE) THEN NULL ELSE AMT_ANNUITY::DOUBLE END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(AMT_ANNUITY::DOUBLE) THEN NULL ELSE AMT_ANNUITY::DOUBLE END) < 0 THEN '-inf'::DOUBLE ELSE NULL END ELSE (CASE WHEN isnan(AMT_ANNUITY::DOUBLE) THEN NULL ELSE AMT_ANNUITY::DOUBLE END) / (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) END AS ANNUITY_INCOME_PERCENT,
    CASE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) IS NULL OR (CASE WHEN isnan(AMT_ANNUITY::DOUBLE) THEN NULL ELSE AMT_ANNUITY::DOUBLE END) IS NULL THEN NULL WHEN (CASE WHEN isnan(AMT_ANNUITY::DOUBLE) THEN NULL ELSE AMT_ANNUITY::DOUBLE END) = 0 THEN CASE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) < 0 THEN '-inf'::DOUBLE ELSE NULL END ELSE (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) / (CASE WHEN isnan(AMT_ANNUITY::DOUBLE) THEN NULL ELSE AMT_ANNUITY::DOUBLE END) END AS CREDIT_TERM,
    CASE WHEN (CASE WHEN isnan(DAYS_EMPLOYED::DOUBLE) THEN NULL ELSE DAYS_EMPLOYED::DOUBLE END) IS NULL OR (CASE WHEN isnan(DAYS_BIRTH::DOUBLE) THEN NULL ELSE DAYS_BIRTH::DOUBLE END) IS NULL THEN NULL WHEN (CASE WHEN isnan(DAYS_BIRTH::DOUBLE) THEN NULL ELSE DAYS_BIRTH::DOUBLE END) = 0 THEN CASE WHEN (CASE WHEN isnan(DAYS_EMPLOYED::DOUBLE) THEN NULL ELSE DAYS_EMPLOYED::DOUBLE END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(DAYS_EMPLOYED::DOUBLE) THEN NULL ELSE DAYS_EMPLOYED::DOUBLE END) < 0 THEN '-inf'::DOUBLE ELSE NULL END ELSE (CASE WHEN isnan(DAYS_EMPLOYED::DOUBLE) THEN NULL ELSE DAYS_EMPLOYED::DOUBLE END) / (CASE WHEN isnan(DAYS_BIRTH::DOUBLE) THEN NULL ELSE DAYS_BIRTH::DOUBLE END) END AS DAYS_EMPLOYED_PERCENT,
    CASE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) IS NULL OR (CASE WHEN isnan(AMT_GOODS_PRICE::DOUBLE) THEN NULL ELSE AMT_GOODS_PRICE::DOUBLE END) IS NULL THEN NULL WHEN (CASE WHEN isnan(AMT_GOODS_PRICE::DOUBLE) THEN NULL ELSE AMT_GOODS_PRICE::DOUBLE END) = 0 THEN CASE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) < 0 THEN '-inf'::DOUBLE ELSE NULL END ELSE (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) / (CASE WHEN isnan(AMT_GOODS_PRICE::DOUBLE) THEN NULL ELSE AMT_GOODS_PRICE::DOUBLE END) END AS CREDIT_PRICE_OF_GOODS_RATIO
FROM application_train

SELECT TARGET, avg(CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) AS mean_credit, avg(CASE WHEN isnan(AMT_GOODS_PRICE::DOUBLE) THEN NULL ELSE AMT_GOODS_PRICE::DOUBLE END) AS mean_goods_price
FROM application_train GROUP BY TARGET

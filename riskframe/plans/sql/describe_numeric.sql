SELECT 'CNT_CHILDREN' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(CNT_CHILDREN::DOUBLE) THEN NULL ELSE CNT_CHILDREN::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'AMT_CREDIT' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'AMT_ANNUITY' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(AMT_ANNUITY::DOUBLE) THEN NULL ELSE AMT_ANNUITY::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(AMT_GOODS_PRICE::DOUBLE) THEN NULL ELSE AMT_GOODS_PRICE::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(REGION_POPULATION_RELATIVE::DOUBLE) THEN NULL ELSE REGION_POPULATION_RELATIVE::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'DAYS_BIRTH' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(DAYS_BIRTH::DOUBLE) THEN NULL ELSE DAYS_BIRTH::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'DAYS_EMPLOYED' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(DAYS_EMPLOYED::DOUBLE) THEN NULL ELSE DAYS_EMPLOYED::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'DAYS_REGISTRATION' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(DAYS_REGISTRATION::DOUBLE) THEN NULL ELSE DAYS_REGISTRATION::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(DAYS_ID_PUBLISH::DOUBLE) THEN NULL ELSE DAYS_ID_PUBLISH::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'OWN_CAR_AGE' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(OWN_CAR_AGE::DOUBLE) THEN NULL ELSE OWN_CAR_AGE::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'FLAG_MOBIL' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(FLAG_MOBIL::DOUBLE) THEN NULL ELSE FLAG_MOBIL::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'FLAG_EMAIL' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(FLAG_EMAIL::DOUBLE) THEN NULL ELSE FLAG_EMAIL::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(CNT_FAM_MEMBERS::DOUBLE) THEN NULL ELSE CNT_FAM_MEMBERS::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(REGION_RATING_CLIENT::DOUBLE) THEN NULL ELSE REGION_RATING_CLIENT::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'HOUR_APPR_PROCESS_START' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(HOUR_APPR_PROCESS_START::DOUBLE) THEN NULL ELSE HOUR_APPR_PROCESS_START::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'EXT_SOURCE_1' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(EXT_SOURCE_1::DOUBLE) THEN NULL ELSE EXT_SOURCE_1::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'EXT_SOURCE_2' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(EXT_SOURCE_2::DOUBLE) THEN NULL ELSE EXT_SOURCE_2::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'EXT_SOURCE_3' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(EXT_SOURCE_3::DOUBLE) THEN NULL ELSE EXT_SOURCE_3::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'APARTMENTS_AVG' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(APARTMENTS_AVG::DOUBLE) THEN NULL ELSE APARTMENTS_AVG::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'FLOORSMAX_AVG' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(FLOORSMAX_AVG::DOUBLE) THEN NULL ELSE FLOORSMAX_AVG::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'TOTALAREA_MODE' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(TOTALAREA_MODE::DOUBLE) THEN NULL ELSE TOTALAREA_MODE::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE::DOUBLE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'FLAG_DOCUMENT_3' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(FLAG_DOCUMENT_3::DOUBLE) THEN NULL ELSE FLAG_DOCUMENT_3::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_HOUR' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_HOUR::DOUBLE) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_HOUR::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_DAY' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY::DOUBLE) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_WEEK' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_WEEK::DOUBLE) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_WEEK::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_MON' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_MON::DOUBLE) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_MON::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_QRT' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_QRT::DOUBLE) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_QRT::DOUBLE END AS v FROM application_train)
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS Features, count(v)::BIGINT AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR::DOUBLE) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR::DOUBLE END AS v FROM application_train)

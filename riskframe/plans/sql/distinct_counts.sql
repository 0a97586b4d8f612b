SELECT 'SK_ID_CURR' AS "column", count(DISTINCT SK_ID_CURR)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'TARGET' AS "column", count(DISTINCT TARGET)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'NAME_CONTRACT_TYPE' AS "column", count(DISTINCT NAME_CONTRACT_TYPE)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'CODE_GENDER' AS "column", count(DISTINCT CODE_GENDER)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_OWN_CAR' AS "column", count(DISTINCT FLAG_OWN_CAR)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_OWN_REALTY' AS "column", count(DISTINCT FLAG_OWN_REALTY)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'CNT_CHILDREN' AS "column", count(DISTINCT CNT_CHILDREN)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS "column", count(DISTINCT CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'AMT_CREDIT' AS "column", count(DISTINCT CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'AMT_ANNUITY' AS "column", count(DISTINCT CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS "column", count(DISTINCT CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'NAME_TYPE_SUITE' AS "column", count(DISTINCT NAME_TYPE_SUITE)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'NAME_INCOME_TYPE' AS "column", count(DISTINCT NAME_INCOME_TYPE)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS "column", count(DISTINCT NAME_EDUCATION_TYPE)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'NAME_FAMILY_STATUS' AS "column", count(DISTINCT NAME_FAMILY_STATUS)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'NAME_HOUSING_TYPE' AS "column", count(DISTINCT NAME_HOUSING_TYPE)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE' AS "column", count(DISTINCT CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'DAYS_BIRTH' AS "column", count(DISTINCT DAYS_BIRTH)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'DAYS_EMPLOYED' AS "column", count(DISTINCT DAYS_EMPLOYED)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'DAYS_REGISTRATION' AS "column", count(DISTINCT CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS "column", count(DISTINCT DAYS_ID_PUBLISH)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'OWN_CAR_AGE' AS "column", count(DISTINCT CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_MOBIL' AS "column", count(DISTINCT FLAG_MOBIL)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_EMAIL' AS "column", count(DISTINCT FLAG_EMAIL)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'OCCUPATION_TYPE' AS "column", count(DISTINCT OCCUPATION_TYPE)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS "column", count(DISTINCT CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS "column", count(DISTINCT REGION_RATING_CLIENT)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'WEEKDAY_APPR_PROCESS_START' AS "column", count(DISTINCT WEEKDAY_APPR_PROCESS_START)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'HOUR_APPR_PROCESS_START' AS "column", count(DISTINCT HOUR_APPR_PROCESS_START)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'ORGANIZATION_TYPE' AS "column", count(DISTINCT ORGANIZATION_TYPE)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_1' AS "column", count(DISTINCT CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_2' AS "column", count(DISTINCT CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_3' AS "column", count(DISTINCT CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'APARTMENTS_AVG' AS "column", count(DISTINCT CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'FLOORSMAX_AVG' AS "column", count(DISTINCT CASE WHEN isnan(FLOORSMAX_AVG) THEN NULL ELSE FLOORSMAX_AVG END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'TOTALAREA_MODE' AS "column", count(DISTINCT CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS "column", count(DISTINCT CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_3' AS "column", count(DISTINCT FLAG_DOCUMENT_3)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_HOUR' AS "column", count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_HOUR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_HOUR END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_DAY' AS "column", count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_WEEK' AS "column", count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_WEEK) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_WEEK END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_MON' AS "column", count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_MON) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_MON END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_QRT' AS "column", count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_QRT) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_QRT END)::BIGINT AS n_distinct FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS "column", count(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END)::BIGINT AS n_distinct FROM application_train

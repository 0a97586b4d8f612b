SELECT 'SK_ID_CURR' AS Features, (count(*) - count_if((SK_ID_CURR IS NULL)))::BIGINT AS count, count_if((SK_ID_CURR IS NULL))::BIGINT AS NullCount, count_if((SK_ID_CURR IS NULL)) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'TARGET' AS Features, (count(*) - count_if((TARGET IS NULL)))::BIGINT AS count, count_if((TARGET IS NULL))::BIGINT AS NullCount, count_if((TARGET IS NULL)) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'CNT_CHILDREN' AS Features, (count(*) - count_if((CNT_CHILDREN IS NULL)))::BIGINT AS count, count_if((CNT_CHILDREN IS NULL))::BIGINT AS NullCount, count_if((CNT_CHILDREN IS NULL)) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS Features, (count(*) - count_if((AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL))))::BIGINT AS count, count_if((AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL)))::BIGINT AS NullCount, count_if((AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'AMT_CREDIT' AS Features, (count(*) - count_if((AMT_CREDIT IS NULL OR isnan(AMT_CREDIT))))::BIGINT AS count, count_if((AMT_CREDIT IS NULL OR isnan(AMT_CREDIT)))::BIGINT AS NullCount, count_if((AMT_CREDIT IS NULL OR isnan(AMT_CREDIT))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'AMT_ANNUITY' AS Features, (count(*) - count_if((AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY))))::BIGINT AS count, count_if((AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY)))::BIGINT AS NullCount, count_if((AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS Features, (count(*) - count_if((AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE))))::BIGINT AS count, count_if((AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE)))::BIGINT AS NullCount, count_if((AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE' AS Features, (count(*) - count_if((REGION_POPULATION_RELATIVE IS NULL OR isnan(REGION_POPULATION_RELATIVE))))::BIGINT AS count, count_if((REGION_POPULATION_RELATIVE IS NULL OR isnan(REGION_POPULATION_RELATIVE)))::BIGINT AS NullCount, count_if((REGION_POPULATION_RELATIVE IS NULL OR isnan(REGION_POPULATION_RELATIVE))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'DAYS_BIRTH' AS Features, (count(*) - count_if((DAYS_BIRTH IS NULL)))::BIGINT AS count, count_if((DAYS_BIRTH IS NULL))::BIGINT AS NullCount, count_if((DAYS_BIRTH IS NULL)) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'DAYS_EMPLOYED' AS Features, (count(*) - count_if((DAYS_EMPLOYED IS NULL)))::BIGINT AS count, count_if((DAYS_EMPLOYED IS NULL))::BIGINT AS NullCount, count_if((DAYS_EMPLOYED IS NULL)) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'DAYS_REGISTRATION' AS Features, (count(*) - count_if((DAYS_REGISTRATION IS NULL OR isnan(DAYS_REGISTRATION))))::BIGINT AS count, count_if((DAYS_REGISTRATION IS NULL OR isnan(DAYS_REGISTRATION)))::BIGINT AS NullCount, count_if((DAYS_REGISTRATION IS NULL OR isnan(DAYS_REGISTRATION))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS Features, (count(*) - count_if((DAYS_ID_PUBLISH IS NULL)))::BIGINT AS count, count_if((DAYS_ID_PUBLISH IS NULL))::BIGINT AS NullCount, count_if((DAYS_ID_PUBLISH IS NULL)) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'OWN_CAR_AGE' AS Features, (count(*) - count_if((OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE))))::BIGINT AS count, count_if((OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE)))::BIGINT AS NullCount, count_if((OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'FLAG_MOBIL' AS Features, (count(*) - count_if((FLAG_MOBIL IS NULL)))::BIGINT AS count, count_if((FLAG_MOBIL IS NULL))::BIGINT AS NullCount, count_if((FLAG_MOBIL IS NULL)) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'FLAG_EMAIL' AS Features, (count(*) - count_if((FLAG_EMAIL IS NULL)))::BIGINT AS count, count_if((FLAG_EMAIL IS NULL))::BIGINT AS NullCount, count_if((FLAG_EMAIL IS NULL)) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS Features, (count(*) - count_if((CNT_FAM_MEMBERS IS NULL OR isnan(CNT_FAM_MEMBERS))))::BIGINT AS count, count_if((CNT_FAM_MEMBERS IS NULL OR isnan(CNT_FAM_MEMBERS)))::BIGINT AS NullCount, count_if((CNT_FAM_MEMBERS IS NULL OR isnan(CNT_FAM_MEMBERS))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS Features, (count(*) - count_if((REGION_RATING_CLIENT IS NULL)))::BIGINT AS count, count_if((REGION_RATING_CLIENT IS NULL))::BIGINT AS NullCount, count_if((REGION_RATING_CLIENT IS NULL)) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'HOUR_APPR_PROCESS_START' AS Features, (count(*) - count_if((HOUR_APPR_PROCESS_START IS NULL)))::BIGINT AS count, count_if((HOUR_APPR_PROCESS_START IS NULL))::BIGINT AS NullCount, count_if((HOUR_APPR_PROCESS_START IS NULL)) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_1' AS Features, (count(*) - count_if((EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1))))::BIGINT AS count, count_if((EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1)))::BIGINT AS NullCount, count_if((EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_2' AS Features, (count(*) - count_if((EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2))))::BIGINT AS count, count_if((EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2)))::BIGINT AS NullCount, count_if((EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_3' AS Features, (count(*) - count_if((EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3))))::BIGINT AS count, count_if((EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3)))::BIGINT AS NullCount, count_if((EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'APARTMENTS_AVG' AS Features, (count(*) - count_if((APARTMENTS_AVG IS NULL OR isnan(APARTMENTS_AVG))))::BIGINT AS count, count_if((APARTMENTS_AVG IS NULL OR isnan(APARTMENTS_AVG)))::BIGINT AS NullCount, count_if((APARTMENTS_AVG IS NULL OR isnan(APARTMENTS_AVG))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'FLOORSMAX_AVG' AS Features, (count(*) - count_if((FLOORSMAX_AVG IS NULL OR isnan(FLOORSMAX_AVG))))::BIGINT AS count, count_if((FLOORSMAX_AVG IS NULL OR isnan(FLOORSMAX_AVG)))::BIGINT AS NullCount, count_if((FLOORSMAX_AVG IS NULL OR isnan(FLOORSMAX_AVG))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'TOTALAREA_MODE' AS Features, (count(*) - count_if((TOTALAREA_MODE IS NULL OR isnan(TOTALAREA_MODE))))::BIGINT AS count, count_if((TOTALAREA_MODE IS NULL OR isnan(TOTALAREA_MODE)))::BIGINT AS NullCount, count_if((TOTALAREA_MODE IS NULL OR isnan(TOTALAREA_MODE))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS Features, (count(*) - count_if((DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(DAYS_LAST_PHONE_CHANGE))))::BIGINT AS count, count_if((DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(DAYS_LAST_PHONE_CHANGE)))::BIGINT AS NullCount, count_if((DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(DAYS_LAST_PHONE_CHANGE))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_3' AS Features, (count(*) - count_if((FLAG_DOCUMENT_3 IS NULL)))::BIGINT AS count, count_if((FLAG_DOCUMENT_3 IS NULL))::BIGINT AS NullCount, count_if((FLAG_DOCUMENT_3 IS NULL)) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_HOUR' AS Features, (count(*) - count_if((AMT_REQ_CREDIT_BUREAU_HOUR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_HOUR))))::BIGINT AS count, count_if((AMT_REQ_CREDIT_BUREAU_HOUR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_HOUR)))::BIGINT AS NullCount, count_if((AMT_REQ_CREDIT_BUREAU_HOUR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_HOUR))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_DAY' AS Features, (count(*) - count_if((AMT_REQ_CREDIT_BUREAU_DAY IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_DAY))))::BIGINT AS count, count_if((AMT_REQ_CREDIT_BUREAU_DAY IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_DAY)))::BIGINT AS NullCount, count_if((AMT_REQ_CREDIT_BUREAU_DAY IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_DAY))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_WEEK' AS Features, (count(*) - count_if((AMT_REQ_CREDIT_BUREAU_WEEK IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_WEEK))))::BIGINT AS count, count_if((AMT_REQ_CREDIT_BUREAU_WEEK IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_WEEK)))::BIGINT AS NullCount, count_if((AMT_REQ_CREDIT_BUREAU_WEEK IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_WEEK))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_MON' AS Features, (count(*) - count_if((AMT_REQ_CREDIT_BUREAU_MON IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_MON))))::BIGINT AS count, count_if((AMT_REQ_CREDIT_BUREAU_MON IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_MON)))::BIGINT AS NullCount, count_if((AMT_REQ_CREDIT_BUREAU_MON IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_MON))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_QRT' AS Features, (count(*) - count_if((AMT_REQ_CREDIT_BUREAU_QRT IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_QRT))))::BIGINT AS count, count_if((AMT_REQ_CREDIT_BUREAU_QRT IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_QRT)))::BIGINT AS NullCount, count_if((AMT_REQ_CREDIT_BUREAU_QRT IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_QRT))) / count(*) AS NullRatio FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS Features, (count(*) - count_if((AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR))))::BIGINT AS count, count_if((AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR)))::BIGINT AS NullCount, count_if((AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR))) / count(*) AS NullRatio FROM application_train

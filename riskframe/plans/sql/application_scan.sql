SELECT
    SK_ID_CURR AS SK_ID_CURR,
    TARGET AS TARGET,
    NAME_CONTRACT_TYPE AS NAME_CONTRACT_TYPE,
    CODE_GENDER AS CODE_GENDER,
    FLAG_OWN_CAR AS FLAG_OWN_CAR,
    FLAG_OWN_REALTY AS FLAG_OWN_REALTY,
    CNT_CHILDREN AS CNT_CHILDREN,
    CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL,
    CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT,
    CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY,
    CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE,
    NAME_TYPE_SUITE AS NAME_TYPE_SUITE,
    NAME_INCOME_TYPE AS NAME_INCOME_TYPE,
    NAME_EDUCATION_TYPE AS NAME_EDUCATION_TYPE,
    NAME_FAMILY_STATUS AS NAME_FAMILY_STATUS,
    NAME_HOUSING_TYPE AS NAME_HOUSING_TYPE,
    CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS REGION_POPULATION_RELATIVE,
    DAYS_BIRTH AS DAYS_BIRTH,
    DAYS_EMPLOYED AS DAYS_EMPLOYED,
    CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DAYS_REGISTRATION,
    DAYS_ID_PUBLISH AS DAYS_ID_PUBLISH,
    CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS OWN_CAR_AGE,
    FLAG_MOBIL AS FLAG_MOBIL,
    FLAG_EMAIL AS FLAG_EMAIL,
    OCCUPATION_TYPE AS OCCUPATION_TYPE,
    CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS CNT_FAM_MEMBERS,
    REGION_RATING_CLIENT AS REGION_RATING_CLIENT,
    WEEKDAY_APPR_PROCESS_START AS WEEKDAY_APPR_PROCESS_START,
    HOUR_APPR_PROCESS_START AS HOUR_APPR_PROCESS_START,
    ORGANIZATION_TYPE AS ORGANIZATION_TYPE,
    CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS EXT_SOURCE_1,
    CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS EXT_SOURCE_2,
    CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS EXT_SOURCE_3,
    CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS APARTMENTS_AVG,
    CASE WHEN isnan(FLOORSMAX_AVG) THEN NULL ELSE FLOORSMAX_AVG END AS FLOORSMAX_AVG,
    CASE WHEN isnan(TOTALAREA_MODE) THEN NULL ELSE TOTALAREA_MODE END AS TOTALAREA_MODE,
    CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE,
    FLAG_DOCUMENT_3 AS FLAG_DOCUMENT_3,
    CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_HOUR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_HOUR END AS AMT_REQ_CREDIT_BUREAU_HOUR,
    CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_DAY) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_DAY END AS AMT_REQ_CREDIT_BUREAU_DAY,
    CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_WEEK) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_WEEK END AS AMT_REQ_CREDIT_BUREAU_WEEK,
    CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_MON) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_MON END AS AMT_REQ_CREDIT_BUREAU_MON,
    CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_QRT) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_QRT END AS AMT_REQ_CREDIT_BUREAU_QRT,
    CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS AMT_REQ_CREDIT_BUREAU_YEAR
FROM application_train

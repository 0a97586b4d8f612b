WITH bureau_rollup AS (
    SELECT SK_ID_CURR,
        count_if(CREDIT_ACTIVE = 'Active') AS NUMBER_OF_ACTIVE_CREDIT_BUREAU,
        coalesce(sum(CASE WHEN isnan(AMT_CREDIT_SUM::DOUBLE) THEN NULL ELSE AMT_CREDIT_SUM::DOUBLE END), 0) AS TOTAL_CUSTOMER_CREDIT_BUREAU,
        coalesce(sum(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT::DOUBLE) THEN NULL ELSE AMT_CREDIT_SUM_DEBT::DOUBLE END), 0) AS TOTAL_CUSTOMER_DEBT_BUREAU,
        coalesce(sum(CASE WHEN isnan(AMT_CREDIT_SUM_LIMIT::DOUBLE) THEN NULL ELSE AMT_CREDIT_SUM_LIMIT::DOUBLE END), 0) AS TOTAL_CUSTOMER_LIMIT_BUREAU,
        count(SK_ID_BUREAU) AS NUMBER_OF_PREVIOUS_CREDIT_BUREAU
    FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
),
pos_rollup AS (
    SELECT SK_ID_CURR,
        count(SK_ID_PREV) AS NUMBER_OF_PREVIOUS_CREDIT_CASH,
        count_if(NAME_CONTRACT_STATUS = 'Active') AS NUMBER_OF_ACTIVE_CONTRACT_CASH,
        avg(CASE WHEN isnan(CNT_INSTALMENT::DOUBLE) THEN NULL ELSE CNT_INSTALMENT::DOUBLE END) AS AVG_OF_INSTALLMENTS_CASH,
        avg(CASE WHEN isnan(CNT_INSTALMENT_FUTURE::DOUBLE) THEN NULL ELSE CNT_INSTALMENT_FUTURE::DOUBLE END) AS AVG_OF_INSTALLMENTS_LEFT_CASH
    FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
),
card_rollup AS (
    SELECT SK_ID_CURR,
        count_if(NAME_CONTRACT_STATUS = 'Active') AS NUMBER_OF_ACTIVE_CONTRACT_CARD,
        count(SK_ID_PREV) AS NUMBER_OF_PREVIOUS_CARD,
        coalesce(sum(CASE WHEN isnan(AMT_BALANCE::DOUBLE) THEN NULL ELSE AMT_BALANCE::DOUBLE END), 0) AS TOTAL_AMOUNT_BALANCE_CARD,
        coalesce(sum(CASE WHEN isnan(AMT_CREDIT_LIMIT_ACTUAL::DOUBLE) THEN NULL ELSE AMT_CREDIT_LIMIT_ACTUAL::DOUBLE END), 0) AS TOTAL_LIMIT_CARD,
        coalesce(sum(CASE WHEN isnan(AMT_DRAWINGS_CURRENT::DOUBLE) THEN NULL ELSE AMT_DRAWINGS_CURRENT::DOUBLE END), 0) AS TOTAL_DRAVINGS_CARD,
        coalesce(sum(CNT_DRAWINGS_CURRENT), 0)::BIGINT AS COUNT_OF_DRAVINGS_CARD
    FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
),
previous_rollup AS (
    SELECT SK_ID_CURR,
        count_if(NAME_CONTRACT_STATUS = 'Approved') AS COUNT_OF_APPROVED_APPLS,
        count(SK_ID_PREV) AS NUMBER_OF_PREVIOUS_APPLS,
        coalesce(sum(CASE WHEN isnan(AMT_ANNUITY::DOUBLE) THEN NULL ELSE AMT_ANNUITY::DOUBLE END), 0) AS TOTAL_ANNUITY_APPLS,
        coalesce(sum(CASE WHEN isnan(AMT_APPLICATION::DOUBLE) THEN NULL ELSE AMT_APPLICATION::DOUBLE END), 0) AS TOTAL_APPLS,
        coalesce(sum(CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END), 0) AS TOTAL_CREDIT_APPLS
    FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
),
installment_rollup AS (
    SELECT SK_ID_CURR, avg(NUM_INSTALMENT_NUMBER::DOUBLE) AS AVERAGE_OF_INSTALLMENT_PAYMENT
    FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
),
unpruned AS (
    SELECT k.*,
    CASE WHEN (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) > (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) THEN 1 ELSE 0 END::INTEGER AS INCOME_GT_CREDIT_FLAG,
    CASE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) IS NULL OR (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) IS NULL THEN NULL WHEN (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) = 0 THEN CASE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) < 0 THEN '-inf'::DOUBLE ELSE NULL END ELSE (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) / (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) END AS CREDIT_INCOME_PERCENT,
    CASE WHEN (CASE WHEN isnan(AMT_ANNUITY::DOUBLE) THEN NULL ELSE AMT_ANNUITY::DOUBLE END) IS NULL OR (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) IS NULL THEN NULL WHEN (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) = 0 THEN CASE WHEN (CASE WHEN isnan(AMT_ANNUITY::DOUBLE) THEN NULL ELSE AMT_ANNUITY::DOUBLE END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(AMT_ANNUITY::DOUBLE) THEN NULL ELSE AMT_ANNUITY::DOUBLE END) < 0 THEN '-inf'::DOUBLE ELSE NULL END ELSE (CASE WHEN isnan(AMT_ANNUITY::DOUBLE) THEN NULL ELSE AMT_ANNUITY::DOUBLE END) / (CASE WHEN isnan(AMT_INCOME_TOTAL::DOUBLE) THEN NULL ELSE AMT_INCOME_TOTAL::DOUBLE END) END AS ANNUITY_INCOME_PERCENT,
    CASE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) IS NULL OR (CASE WHEN isnan(AMT_ANNUITY::DOUBLE) THEN NULL ELSE AMT_ANNUITY::DOUBLE END) IS NULL THEN NULL WHEN (CASE WHEN isnan(AMT_ANNUITY::DOUBLE) THEN NULL ELSE AMT_ANNUITY::DOUBLE END) = 0 THEN CASE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) < 0 THEN '-inf'::DOUBLE ELSE NULL END ELSE (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) / (CASE WHEN isnan(AMT_ANNUITY::DOUBLE) THEN NULL ELSE AMT_ANNUITY::DOUBLE END) END AS CREDIT_TERM,
    CASE WHEN (CASE WHEN isnan(DAYS_EMPLOYED::DOUBLE) THEN NULL ELSE DAYS_EMPLOYED::DOUBLE END) IS NULL OR (CASE WHEN isnan(DAYS_BIRTH::DOUBLE) THEN NULL ELSE DAYS_BIRTH::DOUBLE END) IS NULL THEN NULL WHEN (CASE WHEN isnan(DAYS_BIRTH::DOUBLE) THEN NULL ELSE DAYS_BIRTH::DOUBLE END) = 0 THEN CASE WHEN (CASE WHEN isnan(DAYS_EMPLOYED::DOUBLE) THEN NULL ELSE DAYS_EMPLOYED::DOUBLE END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(DAYS_EMPLOYED::DOUBLE) THEN NULL ELSE DAYS_EMPLOYED::DOUBLE END) < 0 THEN '-inf'::DOUBLE ELSE NULL END ELSE (CASE WHEN isnan(DAYS_EMPLOYED::DOUBLE) THEN NULL ELSE DAYS_EMPLOYED::DOUBLE END) / (CASE WHEN isnan(DAYS_BIRTH::DOUBLE) THEN NULL ELSE DAYS_BIRTH::DOUBLE END) END AS DAYS_EMPLOYED_PERCENT,
    CASE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) IS NULL OR (CASE WHEN isnan(AMT_GOODS_PRICE::DOUBLE) THEN NULL ELSE AMT_GOODS_PRICE::DOUBLE END) IS NULL THEN NULL WHEN (CASE WHEN isnan(AMT_GOODS_PRICE::DOUBLE) THEN NULL ELSE AMT_GOODS_PRICE::DOUBLE END) = 0 THEN CASE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) < 0 THEN '-inf'::DOUBLE ELSE NULL END ELSE (CASE WHEN isnan(AMT_CREDIT::DOUBLE) THEN NULL ELSE AMT_CREDIT::DOUBLE END) / (CASE WHEN isnan(AMT_GOODS_PRICE::DOUBLE) THEN NULL ELSE AMT_GOODS_PRICE::DOUBLE END) END AS CREDIT_PRICE_OF_GOODS_RATIO,
    (coalesce(b.NUMBER_OF_ACTIVE_CREDIT_BUREAU, 0))::BIGINT AS NUMBER_OF_ACTIVE_CREDIT_BUREAU,
    (coalesce(b.TOTAL_CUSTOMER_CREDIT_BUREAU, 0))::DOUBLE AS TOTAL_CUSTOMER_CREDIT_BUREAU,
    (coalesce(b.TOTAL_CUSTOMER_DEBT_BUREAU, 0))::DOUBLE AS TOTAL_CUSTOMER_DEBT_BUREAU,
    (coalesce(b.TOTAL_CUSTOMER_LIMIT_BUREAU, 0))::DOUBLE AS TOTAL_CUSTOMER_LIMIT_BUREAU,
    (coalesce(b.NUMBER_OF_PREVIOUS_CREDIT_BUREAU, 0))::BIGINT AS NUMBER_OF_PREVIOUS_CREDIT_BUREAU,
    (coalesce(p.NUMBER_OF_PREVIOUS_CREDIT_CASH, 0))::BIGINT AS NUMBER_OF_PREVIOUS_CREDIT_CASH,
    (coalesce(p.NUMBER_OF_ACTIVE_CONTRACT_CASH, 0))::BIGINT AS NUMBER_OF_ACTIVE_CONTRACT_CASH,
    (coalesce(p.AVG_OF_INSTALLMENTS_CASH, 0))::DOUBLE AS AVG_OF_INSTALLMENTS_CASH,
    (coalesce(p.AVG_OF_INSTALLMENTS_LEFT_CASH, 0))::DOUBLE AS AVG_OF_INSTALLMENTS_LEFT_CASH,
    (c.NUMBER_OF_ACTIVE_CONTRACT_CARD)::BIGINT AS NUMBER_OF_ACTIVE_CONTRACT_CARD,
    (c.NUMBER_OF_PREVIOUS_CARD)::BIGINT AS NUMBER_OF_PREVIOUS_CARD,
    (c.TOTAL_AMOUNT_BALANCE_CARD)::DOUBLE AS TOTAL_AMOUNT_BALANCE_CARD,
    (c.TOTAL_LIMIT_CARD)::DOUBLE AS TOTAL_LIMIT_CARD,
    (c.TOTAL_DRAVINGS_CARD)::DOUBLE AS TOTAL_DRAVINGS_CARD,
    (c.COUNT_OF_DRAVINGS_CARD)::BIGINT AS COUNT_OF_DRAVINGS_CARD,
    (coalesce(v.COUNT_OF_APPROVED_APPLS, 0))::BIGINT AS COUNT_OF_APPROVED_APPLS,
    (coalesce(v.NUMBER_OF_PREVIOUS_APPLS, 0))::BIGINT AS NUMBER_OF_PREVIOUS_APPLS,
    (coalesce(v.TOTAL_ANNUITY_APPLS, 0))::DOUBLE AS TOTAL_ANNUITY_APPLS,
    (coalesce(v.TOTAL_APPLS, 0))::DOUBLE AS TOTAL_APPLS,
    (coalesce(v.TOTAL_CREDIT_APPLS, 0))::DOUBLE AS TOTAL_CREDIT_APPLS,
    (coalesce(i.AVERAGE_OF_INSTALLMENT_PAYMENT, 0))::DOUBLE AS AVERAGE_OF_INSTALLMENT_PAYMENT
    FROM application_train k
    LEFT JOIN bureau_rollup b ON b.SK_ID_CURR = k.SK_ID_CURR
    LEFT JOIN pos_rollup p ON p.SK_ID_CURR = k.SK_ID_CURR
    LEFT JOIN card_rollup c ON c.SK_ID_CURR = k.SK_ID_CURR
    LEFT JOIN previous_rollup v ON v.SK_ID_CURR = k.SK_ID_CURR
    LEFT JOIN installment_rollup i ON i.SK_ID_CURR = k.SK_ID_CURR
),
counts AS (
    SELECT 1 AS position, 'SK_ID_CURR' AS "column", count(*) AS row_count, count_if((SK_ID_CURR IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 2 AS position, 'TARGET' AS "column", count(*) AS row_count, count_if((TARGET IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 3 AS position, 'NAME_CONTRACT_TYPE' AS "column", count(*) AS row_count, count_if((NAME_CONTRACT_TYPE IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 4 AS position, 'CODE_GENDER' AS "column", count(*) AS row_count, count_if((CODE_GENDER IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 5 AS position, 'FLAG_OWN_CAR' AS "column", count(*) AS row_count, count_if((FLAG_OWN_CAR IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 6 AS position, 'FLAG_OWN_REALTY' AS "column", count(*) AS row_count, count_if((FLAG_OWN_REALTY IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 7 AS position, 'CNT_CHILDREN' AS "column", count(*) AS row_count, count_if((CNT_CHILDREN IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 8 AS position, 'AMT_INCOME_TOTAL' AS "column", count(*) AS row_count, count_if((AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL))) AS null_count FROM unpruned
    UNION ALL
    SELECT 9 AS position, 'AMT_CREDIT' AS "column", count(*) AS row_count, count_if((AMT_CREDIT IS NULL OR isnan(AMT_CREDIT))) AS null_count FROM unpruned
    UNION ALL
    SELECT 10 AS position, 'AMT_ANNUITY' AS "column", count(*) AS row_count, count_if((AMT_ANNUITY IS NULL OR isnan(AMT_ANNUITY))) AS null_count FROM unpruned
    UNION ALL
    SELECT 11 AS position, 'AMT_GOODS_PRICE' AS "column", count(*) AS row_count, count_if((AMT_GOODS_PRICE IS NULL OR isnan(AMT_GOODS_PRICE))) AS null_count FROM unpruned
    UNION ALL
    SELECT 12 AS position, 'NAME_TYPE_SUITE' AS "column", count(*) AS row_count, count_if((NAME_TYPE_SUITE IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 13 AS position, 'NAME_INCOME_TYPE' AS "column", count(*) AS row_count, count_if((NAME_INCOME_TYPE IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 14 AS position, 'NAME_EDUCATION_TYPE' AS "column", count(*) AS row_count, count_if((NAME_EDUCATION_TYPE IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 15 AS position, 'NAME_FAMILY_STATUS' AS "column", count(*) AS row_count, count_if((NAME_FAMILY_STATUS IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 16 AS position, 'NAME_HOUSING_TYPE' AS "column", count(*) AS row_count, count_if((NAME_HOUSING_TYPE IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 17 AS position, 'REGION_POPULATION_RELATIVE' AS "column", count(*) AS row_count, count_if((REGION_POPULATION_RELATIVE IS NULL OR isnan(REGION_POPULATION_RELATIVE))) AS null_count FROM unpruned
    UNION ALL
    SELECT 18 AS position, 'DAYS_BIRTH' AS "column", count(*) AS row_count, count_if((DAYS_BIRTH IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 19 AS position, 'DAYS_EMPLOYED' AS "column", count(*) AS row_count, count_if((DAYS_EMPLOYED IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 20 AS position, 'DAYS_REGISTRATION' AS "column", count(*) AS row_count, count_if((DAYS_REGISTRATION IS NULL OR isnan(DAYS_REGISTRATION))) AS null_count FROM unpruned
    UNION ALL
    SELECT 21 AS position, 'DAYS_ID_PUBLISH' AS "column", count(*) AS row_count, count_if((DAYS_ID_PUBLISH IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 22 AS position, 'OWN_CAR_AGE' AS "column", count(*) AS row_count, count_if((OWN_CAR_AGE IS NULL OR isnan(OWN_CAR_AGE))) AS null_count FROM unpruned
    UNION ALL
    SELECT 23 AS position, 'FLAG_MOBIL' AS "column", count(*) AS row_count, count_if((FLAG_MOBIL IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 24 AS position, 'FLAG_EMAIL' AS "column", count(*) AS row_count, count_if((FLAG_EMAIL IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 25 AS position, 'OCCUPATION_TYPE' AS "column", count(*) AS row_count, count_if((OCCUPATION_TYPE IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 26 AS position, 'CNT_FAM_MEMBERS' AS "column", count(*) AS row_count, count_if((CNT_FAM_MEMBERS IS NULL OR isnan(CNT_FAM_MEMBERS))) AS null_count FROM unpruned
    UNION ALL
    SELECT 27 AS position, 'REGION_RATING_CLIENT' AS "column", count(*) AS row_count, count_if((REGION_RATING_CLIENT IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 28 AS position, 'WEEKDAY_APPR_PROCESS_START' AS "column", count(*) AS row_count, count_if((WEEKDAY_APPR_PROCESS_START IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 29 AS position, 'HOUR_APPR_PROCESS_START' AS "column", count(*) AS row_count, count_if((HOUR_APPR_PROCESS_START IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 30 AS position, 'ORGANIZATION_TYPE' AS "column", count(*) AS row_count, count_if((ORGANIZATION_TYPE IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 31 AS position, 'EXT_SOURCE_1' AS "column", count(*) AS row_count, count_if((EXT_SOURCE_1 IS NULL OR isnan(EXT_SOURCE_1))) AS null_count FROM unpruned
    UNION ALL
    SELECT 32 AS position, 'EXT_SOURCE_2' AS "column", count(*) AS row_count, count_if((EXT_SOURCE_2 IS NULL OR isnan(EXT_SOURCE_2))) AS null_count FROM unpruned
    UNION ALL
    SELECT 33 AS position, 'EXT_SOURCE_3' AS "column", count(*) AS row_count, count_if((EXT_SOURCE_3 IS NULL OR isnan(EXT_SOURCE_3))) AS null_count FROM unpruned
    UNION ALL
    SELECT 34 AS position, 'APARTMENTS_AVG' AS "column", count(*) AS row_count, count_if((APARTMENTS_AVG IS NULL OR isnan(APARTMENTS_AVG))) AS null_count FROM unpruned
    UNION ALL
    SELECT 35 AS position, 'FLOORSMAX_AVG' AS "column", count(*) AS row_count, count_if((FLOORSMAX_AVG IS NULL OR isnan(FLOORSMAX_AVG))) AS null_count FROM unpruned
    UNION ALL
    SELECT 36 AS position, 'TOTALAREA_MODE' AS "column", count(*) AS row_count, count_if((TOTALAREA_MODE IS NULL OR isnan(TOTALAREA_MODE))) AS null_count FROM unpruned
    UNION ALL
    SELECT 37 AS position, 'DAYS_LAST_PHONE_CHANGE' AS "column", count(*) AS row_count, count_if((DAYS_LAST_PHONE_CHANGE IS NULL OR isnan(DAYS_LAST_PHONE_CHANGE))) AS null_count FROM unpruned
    UNION ALL
    SELECT 38 AS position, 'FLAG_DOCUMENT_3' AS "column", count(*) AS row_count, count_if((FLAG_DOCUMENT_3 IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 39 AS position, 'AMT_REQ_CREDIT_BUREAU_HOUR' AS "column", count(*) AS row_count, count_if((AMT_REQ_CREDIT_BUREAU_HOUR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_HOUR))) AS null_count FROM unpruned
    UNION ALL
    SELECT 40 AS position, 'AMT_REQ_CREDIT_BUREAU_DAY' AS "column", count(*) AS row_count, count_if((AMT_REQ_CREDIT_BUREAU_DAY IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_DAY))) AS null_count FROM unpruned
    UNION ALL
    SELECT 41 AS position, 'AMT_REQ_CREDIT_BUREAU_WEEK' AS "column", count(*) AS row_count, count_if((AMT_REQ_CREDIT_BUREAU_WEEK IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_WEEK))) AS null_count FROM unpruned
    UNION ALL
    SELECT 42 AS position, 'AMT_REQ_CREDIT_BUREAU_MON' AS "column", count(*) AS row_count, count_if((AMT_REQ_CREDIT_BUREAU_MON IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_MON))) AS null_count FROM unpruned
    UNION ALL
    SELECT 43 AS position, 'AMT_REQ_CREDIT_BUREAU_QRT' AS "column", count(*) AS row_count, count_if((AMT_REQ_CREDIT_BUREAU_QRT IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_QRT))) AS null_count FROM unpruned
    UNION ALL
    SELECT 44 AS position, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS "column", count(*) AS row_count, count_if((AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR isnan(AMT_REQ_CREDIT_BUREAU_YEAR))) AS null_count FROM unpruned
    UNION ALL
    SELECT 45 AS position, 'INCOME_GT_CREDIT_FLAG' AS "column", count(*) AS row_count, count_if((INCOME_GT_CREDIT_FLAG IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 46 AS position, 'CREDIT_INCOME_PERCENT' AS "column", count(*) AS row_count, count_if((CREDIT_INCOME_PERCENT IS NULL OR isnan(CREDIT_INCOME_PERCENT))) AS null_count FROM unpruned
    UNION ALL
    SELECT 47 AS position, 'ANNUITY_INCOME_PERCENT' AS "column", count(*) AS row_count, count_if((ANNUITY_INCOME_PERCENT IS NULL OR isnan(ANNUITY_INCOME_PERCENT))) AS null_count FROM unpruned
    UNION ALL
    SELECT 48 AS position, 'CREDIT_TERM' AS "column", count(*) AS row_count, count_if((CREDIT_TERM IS NULL OR isnan(CREDIT_TERM))) AS null_count FROM unpruned
    UNION ALL
    SELECT 49 AS position, 'DAYS_EMPLOYED_PERCENT' AS "column", count(*) AS row_count, count_if((DAYS_EMPLOYED_PERCENT IS NULL OR isnan(DAYS_EMPLOYED_PERCENT))) AS null_count FROM unpruned
    UNION ALL
    SELECT 50 AS position, 'CREDIT_PRICE_OF_GOODS_RATIO' AS "column", count(*) AS row_count, count_if((CREDIT_PRICE_OF_GOODS_RATIO IS NULL OR isnan(CREDIT_PRICE_OF_GOODS_RATIO))) AS null_count FROM unpruned
    UNION ALL
    SELECT 51 AS position, 'NUMBER_OF_ACTIVE_CREDIT_BUREAU' AS "column", count(*) AS row_count, count_if((NUMBER_OF_ACTIVE_CREDIT_BUREAU IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 52 AS position, 'TOTAL_CUSTOMER_CREDIT_BUREAU' AS "column", count(*) AS row_count, count_if((TOTAL_CUSTOMER_CREDIT_BUREAU IS NULL OR isnan(TOTAL_CUSTOMER_CREDIT_BUREAU))) AS null_count FROM unpruned
    UNION ALL
    SELECT 53 AS position, 'TOTAL_CUSTOMER_DEBT_BUREAU' AS "column", count(*) AS row_count, count_if((TOTAL_CUSTOMER_DEBT_BUREAU IS NULL OR isnan(TOTAL_CUSTOMER_DEBT_BUREAU))) AS null_count FROM unpruned
    UNION ALL
    SELECT 54 AS position, 'TOTAL_CUSTOMER_LIMIT_BUREAU' AS "column", count(*) AS row_count, count_if((TOTAL_CUSTOMER_LIMIT_BUREAU IS NULL OR isnan(TOTAL_CUSTOMER_LIMIT_BUREAU))) AS null_count FROM unpruned
    UNION ALL
    SELECT 55 AS position, 'NUMBER_OF_PREVIOUS_CREDIT_BUREAU' AS "column", count(*) AS row_count, count_if((NUMBER_OF_PREVIOUS_CREDIT_BUREAU IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 56 AS position, 'NUMBER_OF_PREVIOUS_CREDIT_CASH' AS "column", count(*) AS row_count, count_if((NUMBER_OF_PREVIOUS_CREDIT_CASH IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 57 AS position, 'NUMBER_OF_ACTIVE_CONTRACT_CASH' AS "column", count(*) AS row_count, count_if((NUMBER_OF_ACTIVE_CONTRACT_CASH IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 58 AS position, 'AVG_OF_INSTALLMENTS_CASH' AS "column", count(*) AS row_count, count_if((AVG_OF_INSTALLMENTS_CASH IS NULL OR isnan(AVG_OF_INSTALLMENTS_CASH))) AS null_count FROM unpruned
    UNION ALL
    SELECT 59 AS position, 'AVG_OF_INSTALLMENTS_LEFT_CASH' AS "column", count(*) AS row_count, count_if((AVG_OF_INSTALLMENTS_LEFT_CASH IS NULL OR isnan(AVG_OF_INSTALLMENTS_LEFT_CASH))) AS null_count FROM unpruned
    UNION ALL
    SELECT 60 AS position, 'NUMBER_OF_ACTIVE_CONTRACT_CARD' AS "column", count(*) AS row_count, count_if((NUMBER_OF_ACTIVE_CONTRACT_CARD IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 61 AS position, 'NUMBER_OF_PREVIOUS_CARD' AS "column", count(*) AS row_count, count_if((NUMBER_OF_PREVIOUS_CARD IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 62 AS position, 'TOTAL_AMOUNT_BALANCE_CARD' AS "column", count(*) AS row_count, count_if((TOTAL_AMOUNT_BALANCE_CARD IS NULL OR isnan(TOTAL_AMOUNT_BALANCE_CARD))) AS null_count FROM unpruned
    UNION ALL
    SELECT 63 AS position, 'TOTAL_LIMIT_CARD' AS "column", count(*) AS row_count, count_if((TOTAL_LIMIT_CARD IS NULL OR isnan(TOTAL_LIMIT_CARD))) AS null_count FROM unpruned
    UNION ALL
    SELECT 64 AS position, 'TOTAL_DRAVINGS_CARD' AS "column", count(*) AS row_count, count_if((TOTAL_DRAVINGS_CARD IS NULL OR isnan(TOTAL_DRAVINGS_CARD))) AS null_count FROM unpruned
    UNION ALL
    SELECT 65 AS position, 'COUNT_OF_DRAVINGS_CARD' AS "column", count(*) AS row_count, count_if((COUNT_OF_DRAVINGS_CARD IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 66 AS position, 'COUNT_OF_APPROVED_APPLS' AS "column", count(*) AS row_count, count_if((COUNT_OF_APPROVED_APPLS IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 67 AS position, 'NUMBER_OF_PREVIOUS_APPLS' AS "column", count(*) AS row_count, count_if((NUMBER_OF_PREVIOUS_APPLS IS NULL)) AS null_count FROM unpruned
    UNION ALL
    SELECT 68 AS position, 'TOTAL_ANNUITY_APPLS' AS "column", count(*) AS row_count, count_if((TOTAL_ANNUITY_APPLS IS NULL OR isnan(TOTAL_ANNUITY_APPLS))) AS null_count FROM unpruned
    UNION ALL
    SELECT 69 AS position, 'TOTAL_APPLS' AS "column", count(*) AS row_count, count_if((TOTAL_APPLS IS NULL OR isnan(TOTAL_APPLS))) AS null_count FROM unpruned
    UNION ALL
    SELECT 70 AS position, 'TOTAL_CREDIT_APPLS' AS "column", count(*) AS row_count, count_if((TOTAL_CREDIT_APPLS IS NULL OR isnan(TOTAL_CREDIT_APPLS))) AS null_count FROM unpruned
    UNION ALL
    SELECT 71 AS position, 'AVERAGE_OF_INSTALLMENT_PAYMENT' AS "column", count(*) AS row_count, count_if((AVERAGE_OF_INSTALLMENT_PAYMENT IS NULL OR isnan(AVERAGE_OF_INSTALLMENT_PAYMENT))) AS null_count FROM unpruned
)
SELECT "column", position::INTEGER AS position, (count(*) OVER ())::BIGINT AS n_dropped
FROM counts
WHERE 10 * null_count >= row_count

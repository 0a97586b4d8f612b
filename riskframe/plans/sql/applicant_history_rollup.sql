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
keys AS (
    SELECT SK_ID_CURR, TRUE AS is_train FROM application_train
    UNION ALL
    SELECT SK_ID_CURR, FALSE AS is_train FROM application_test
)
SELECT k.SK_ID_CURR, k.is_train,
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
FROM keys k
LEFT JOIN bureau_rollup b ON b.SK_ID_CURR = k.SK_ID_CURR
LEFT JOIN pos_rollup p ON p.SK_ID_CURR = k.SK_ID_CURR
LEFT JOIN card_rollup c ON c.SK_ID_CURR = k.SK_ID_CURR
LEFT JOIN previous_rollup v ON v.SK_ID_CURR = k.SK_ID_CURR
LEFT JOIN installment_rollup i ON i.SK_ID_CURR = k.SK_ID_CURR

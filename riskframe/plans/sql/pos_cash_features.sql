WITH pos_rollup AS (
    SELECT SK_ID_CURR,
        count(SK_ID_PREV) AS NUMBER_OF_PREVIOUS_CREDIT_CASH,
        count_if(NAME_CONTRACT_STATUS = 'Active') AS NUMBER_OF_ACTIVE_CONTRACT_CASH,
        avg(CASE WHEN isnan(CNT_INSTALMENT::DOUBLE) THEN NULL ELSE CNT_INSTALMENT::DOUBLE END) AS AVG_OF_INSTALLMENTS_CASH,
        avg(CASE WHEN isnan(CNT_INSTALMENT_FUTURE::DOUBLE) THEN NULL ELSE CNT_INSTALMENT_FUTURE::DOUBLE END) AS AVG_OF_INSTALLMENTS_LEFT_CASH
    FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
)
SELECT k.SK_ID_CURR,
    (coalesce(p.NUMBER_OF_PREVIOUS_CREDIT_CASH, 0))::BIGINT AS NUMBER_OF_PREVIOUS_CREDIT_CASH,
    (coalesce(p.NUMBER_OF_ACTIVE_CONTRACT_CASH, 0))::BIGINT AS NUMBER_OF_ACTIVE_CONTRACT_CASH,
    (coalesce(p.AVG_OF_INSTALLMENTS_CASH, 0))::DOUBLE AS AVG_OF_INSTALLMENTS_CASH,
    (coalesce(p.AVG_OF_INSTALLMENTS_LEFT_CASH, 0))::DOUBLE AS AVG_OF_INSTALLMENTS_LEFT_CASH
FROM application_train k
LEFT JOIN pos_rollup p ON p.SK_ID_CURR = k.SK_ID_CURR

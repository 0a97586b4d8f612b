WITH applications AS (
    SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test
)
SELECT 'bureau' AS history, 'SK_ID_CURR' AS key_column, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * REPLACE (nullif(DAYS_CREDIT_ENDDATE, 'nan') AS DAYS_CREDIT_ENDDATE, nullif(DAYS_ENDDATE_FACT, 'nan') AS DAYS_ENDDATE_FACT, nullif(AMT_CREDIT_MAX_OVERDUE, 'nan') AS AMT_CREDIT_MAX_OVERDUE, nullif(AMT_CREDIT_SUM, 'nan') AS AMT_CREDIT_SUM, nullif(AMT_CREDIT_SUM_DEBT, 'nan') AS AMT_CREDIT_SUM_DEBT, nullif(AMT_CREDIT_SUM_LIMIT, 'nan') AS AMT_CREDIT_SUM_LIMIT, nullif(AMT_CREDIT_SUM_OVERDUE, 'nan') AS AMT_CREDIT_SUM_OVERDUE, nullif(AMT_ANNUITY, 'nan') AS AMT_ANNUITY) FROM bureau)) AS repeated_rows,
       count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS missing_keys,
       count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM applications)) AS orphan_rows,
       count(DISTINCT SK_ID_CURR) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM applications)) AS orphan_keys
FROM bureau
UNION ALL
SELECT 'previous_application' AS history, 'SK_ID_CURR' AS key_column, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * REPLACE (nullif(AMT_ANNUITY, 'nan') AS AMT_ANNUITY, nullif(AMT_APPLICATION, 'nan') AS AMT_APPLICATION, nullif(AMT_CREDIT, 'nan') AS AMT_CREDIT, nullif(AMT_DOWN_PAYMENT, 'nan') AS AMT_DOWN_PAYMENT, nullif(AMT_GOODS_PRICE, 'nan') AS AMT_GOODS_PRICE, nullif(CNT_PAYMENT, 'nan') AS CNT_PAYMENT, nullif(DAYS_FIRST_DUE, 'nan') AS DAYS_FIRST_DUE, nullif(DAYS_TERMINATION, 'nan') AS DAYS_TERMINATION, nullif(NFLAG_INSURED_ON_APPROVAL, 'nan') AS NFLAG_INSURED_ON_APPROVAL) FROM previous_application)) AS repeated_rows,
       count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS missing_keys,
       count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM applications)) AS orphan_rows,
       count(DISTINCT SK_ID_CURR) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM applications)) AS orphan_keys
FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS history, 'SK_ID_CURR' AS key_column, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * REPLACE (nullif(CNT_INSTALMENT, 'nan') AS CNT_INSTALMENT, nullif(CNT_INSTALMENT_FUTURE, 'nan') AS CNT_INSTALMENT_FUTURE) FROM pos_cash_balance)) AS repeated_rows,
       count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS missing_keys,
       count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM applications)) AS orphan_rows,
       count(DISTINCT SK_ID_CURR) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM applications)) AS orphan_keys
FROM pos_cash_balance
UNION ALL
SELECT 'credit_card_balance' AS history, 'SK_ID_CURR' AS key_column, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * REPLACE (nullif(AMT_BALANCE, 'nan') AS AMT_BALANCE, nullif(AMT_CREDIT_LIMIT_ACTUAL, 'nan') AS AMT_CREDIT_LIMIT_ACTUAL, nullif(AMT_DRAWINGS_ATM_CURRENT, 'nan') AS AMT_DRAWINGS_ATM_CURRENT, nullif(AMT_DRAWINGS_CURRENT, 'nan') AS AMT_DRAWINGS_CURRENT, nullif(AMT_INST_MIN_REGULARITY, 'nan') AS AMT_INST_MIN_REGULARITY, nullif(AMT_PAYMENT_CURRENT, 'nan') AS AMT_PAYMENT_CURRENT, nullif(AMT_RECEIVABLE_PRINCIPAL, 'nan') AS AMT_RECEIVABLE_PRINCIPAL, nullif(AMT_TOTAL_RECEIVABLE, 'nan') AS AMT_TOTAL_RECEIVABLE, nullif(CNT_DRAWINGS_ATM_CURRENT, 'nan') AS CNT_DRAWINGS_ATM_CURRENT) FROM credit_card_balance)) AS repeated_rows,
       count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS missing_keys,
       count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM applications)) AS orphan_rows,
       count(DISTINCT SK_ID_CURR) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM applications)) AS orphan_keys
FROM credit_card_balance
UNION ALL
SELECT 'installments_payments' AS history, 'SK_ID_CURR' AS key_column, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * REPLACE (nullif(NUM_INSTALMENT_VERSION, 'nan') AS NUM_INSTALMENT_VERSION, nullif(DAYS_INSTALMENT, 'nan') AS DAYS_INSTALMENT, nullif(DAYS_ENTRY_PAYMENT, 'nan') AS DAYS_ENTRY_PAYMENT, nullif(AMT_INSTALMENT, 'nan') AS AMT_INSTALMENT, nullif(AMT_PAYMENT, 'nan') AS AMT_PAYMENT) FROM installments_payments)) AS repeated_rows,
       count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS missing_keys,
       count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM applications)) AS orphan_rows,
       count(DISTINCT SK_ID_CURR) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM applications)) AS orphan_keys
FROM installments_payments
UNION ALL
SELECT 'pos_cash_balance' AS history, 'SK_ID_PREV' AS key_column, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * REPLACE (nullif(CNT_INSTALMENT, 'nan') AS CNT_INSTALMENT, nullif(CNT_INSTALMENT_FUTURE, 'nan') AS CNT_INSTALMENT_FUTURE) FROM pos_cash_balance)) AS repeated_rows,
       count(*) FILTER (WHERE SK_ID_PREV IS NULL) AS missing_keys,
       count(*) FILTER (WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application)) AS orphan_rows,
       count(DISTINCT SK_ID_PREV) FILTER (WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application)) AS orphan_keys
FROM pos_cash_balance
UNION ALL
SELECT 'credit_card_balance' AS history, 'SK_ID_PREV' AS key_column, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * REPLACE (nullif(AMT_BALANCE, 'nan') AS AMT_BALANCE, nullif(AMT_CREDIT_LIMIT_ACTUAL, 'nan') AS AMT_CREDIT_LIMIT_ACTUAL, nullif(AMT_DRAWINGS_ATM_CURRENT, 'nan') AS AMT_DRAWINGS_ATM_CURRENT, nullif(AMT_DRAWINGS_CURRENT, 'nan') AS AMT_DRAWINGS_CURRENT, nullif(AMT_INST_MIN_REGULARITY, 'nan') AS AMT_INST_MIN_REGULARITY, nullif(AMT_PAYMENT_CURRENT, 'nan') AS AMT_PAYMENT_CURRENT, nullif(AMT_RECEIVABLE_PRINCIPAL, 'nan') AS AMT_RECEIVABLE_PRINCIPAL, nullif(AMT_TOTAL_RECEIVABLE, 'nan') AS AMT_TOTAL_RECEIVABLE, nullif(CNT_DRAWINGS_ATM_CURRENT, 'nan') AS CNT_DRAWINGS_ATM_CURRENT) FROM credit_card_balance)) AS repeated_rows,
       count(*) FILTER (WHERE SK_ID_PREV IS NULL) AS missing_keys,
       count(*) FILTER (WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application)) AS orphan_rows,
       count(DISTINCT SK_ID_PREV) FILTER (WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application)) AS orphan_keys
FROM credit_card_balance
UNION ALL
SELECT 'installments_payments' AS history, 'SK_ID_PREV' AS key_column, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * REPLACE (nullif(NUM_INSTALMENT_VERSION, 'nan') AS NUM_INSTALMENT_VERSION, nullif(DAYS_INSTALMENT, 'nan') AS DAYS_INSTALMENT, nullif(DAYS_ENTRY_PAYMENT, 'nan') AS DAYS_ENTRY_PAYMENT, nullif(AMT_INSTALMENT, 'nan') AS AMT_INSTALMENT, nullif(AMT_PAYMENT, 'nan') AS AMT_PAYMENT) FROM installments_payments)) AS repeated_rows,
       count(*) FILTER (WHERE SK_ID_PREV IS NULL) AS missing_keys,
       count(*) FILTER (WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application)) AS orphan_rows,
       count(DISTINCT SK_ID_PREV) FILTER (WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application)) AS orphan_keys
FROM installments_payments

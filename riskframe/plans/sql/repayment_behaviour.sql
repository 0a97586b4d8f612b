WITH payments AS (
    SELECT DISTINCT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER,
           CASE WHEN NOT isnan(NUM_INSTALMENT_VERSION) THEN NUM_INSTALMENT_VERSION END AS version,
           CASE WHEN NOT isnan(DAYS_INSTALMENT) THEN DAYS_INSTALMENT END AS due_day,
           CASE WHEN NOT isnan(DAYS_ENTRY_PAYMENT) THEN DAYS_ENTRY_PAYMENT END AS entry_day,
           CASE WHEN NOT isnan(AMT_INSTALMENT) THEN AMT_INSTALMENT END AS due,
           CASE WHEN NOT isnan(AMT_PAYMENT) THEN AMT_PAYMENT END AS payment
    FROM installments_payments
), instalments AS (
    SELECT SK_ID_CURR, due_day, due, max(entry_day) AS paid_day, sum(payment) AS paid
    FROM payments
    GROUP BY SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER, version, due_day, due
), applicants AS (
    SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test
)
SELECT a.SK_ID_CURR,
       count(i.SK_ID_CURR) AS instalments,
       count(*) FILTER (WHERE i.paid_day > i.due_day) AS late_instalments,
       count(*) FILTER (WHERE i.SK_ID_CURR IS NOT NULL AND i.paid_day IS NULL) AS missed_instalments,
       max(i.paid_day - i.due_day) AS max_delay,
       coalesce(sum(i.due), 0) AS amount_due,
       coalesce(sum(i.paid), 0) AS amount_paid
FROM applicants a LEFT JOIN instalments i ON a.SK_ID_CURR = i.SK_ID_CURR
GROUP BY a.SK_ID_CURR

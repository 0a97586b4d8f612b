WITH installment_rollup AS (
    SELECT SK_ID_CURR, avg(NUM_INSTALMENT_NUMBER::DOUBLE) AS AVERAGE_OF_INSTALLMENT_PAYMENT
    FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
)
SELECT k.SK_ID_CURR,
    (coalesce(i.AVERAGE_OF_INSTALLMENT_PAYMENT, 0))::DOUBLE AS AVERAGE_OF_INSTALLMENT_PAYMENT
FROM application_train k
LEFT JOIN installment_rollup i ON i.SK_ID_CURR = k.SK_ID_CURR

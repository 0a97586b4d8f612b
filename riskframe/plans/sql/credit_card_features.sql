WITH card_rollup AS (
    SELECT SK_ID_CURR,
        count_if(NAME_CONTRACT_STATUS = 'Active') AS NUMBER_OF_ACTIVE_CONTRACT_CARD,
        count(SK_ID_PREV) AS NUMBER_OF_PREVIOUS_CARD,
        coalesce(sum(CASE WHEN isnan(AMT_BALANCE::DOUBLE) THEN NULL ELSE AMT_BALANCE::DOUBLE END), 0) AS TOTAL_AMOUNT_BALANCE_CARD,
        coalesce(sum(CASE WHEN isnan(AMT_CREDIT_LIMIT_ACTUAL::DOUBLE) THEN NULL ELSE AMT_CREDIT_LIMIT_ACTUAL::DOUBLE END), 0) AS TOTAL_LIMIT_CARD,
        coalesce(sum(CASE WHEN isnan(AMT_DRAWINGS_CURRENT::DOUBLE) THEN NULL ELSE AMT_DRAWINGS_CURRENT::DOUBLE END), 0) AS TOTAL_DRAVINGS_CARD,
        coalesce(sum(CNT_DRAWINGS_CURRENT), 0)::BIGINT AS COUNT_OF_DRAVINGS_CARD
    FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
)
SELECT k.SK_ID_CURR,
    (c.NUMBER_OF_ACTIVE_CONTRACT_CARD)::BIGINT AS NUMBER_OF_ACTIVE_CONTRACT_CARD,
    (c.NUMBER_OF_PREVIOUS_CARD)::BIGINT AS NUMBER_OF_PREVIOUS_CARD,
    (c.TOTAL_AMOUNT_BALANCE_CARD)::DOUBLE AS TOTAL_AMOUNT_BALANCE_CARD,
    (c.TOTAL_LIMIT_CARD)::DOUBLE AS TOTAL_LIMIT_CARD,
    (c.TOTAL_DRAVINGS_CARD)::DOUBLE AS TOTAL_DRAVINGS_CARD,
    (c.COUNT_OF_DRAVINGS_CARD)::BIGINT AS COUNT_OF_DRAVINGS_CARD
FROM application_train k
LEFT JOIN card_rollup c ON c.SK_ID_CURR = k.SK_ID_CURR

WITH monthly AS (
    SELECT 'pos_cash' AS product, SK_ID_PREV, MONTHS_BALANCE AS m, max(SK_DPD) AS days FROM pos_cash_balance GROUP BY ALL
    UNION ALL
    SELECT 'credit_card', SK_ID_PREV, MONTHS_BALANCE, max(SK_DPD) FROM credit_card_balance GROUP BY ALL
), staged AS (
    SELECT product, SK_ID_PREV, m,
           CASE WHEN days <= 0 THEN 0 WHEN days <= 30 THEN 1 WHEN days <= 60 THEN 2 WHEN days <= 90 THEN 3 ELSE 4 END AS stage
    FROM monthly
), moves AS (
    SELECT a.product, a.stage AS from_stage, b.stage AS to_stage, count(*) AS moves
    FROM staged a JOIN staged b ON a.product = b.product AND a.SK_ID_PREV = b.SK_ID_PREV AND b.m = a.m + 1
    GROUP BY ALL
)
SELECT product, from_stage, to_stage, moves, moves / sum(moves) OVER (PARTITION BY product, from_stage) AS share
FROM moves

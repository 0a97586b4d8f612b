SELECT 'application_train' AS "table", count(*)::BIGINT AS rows, 44 AS columns FROM application_train
UNION ALL
SELECT 'application_test' AS "table", count(*)::BIGINT AS rows, 43 AS columns FROM application_test

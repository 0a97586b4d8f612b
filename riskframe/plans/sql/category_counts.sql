SELECT 'NAME_FAMILY_STATUS' AS "column", NAME_FAMILY_STATUS AS value, count(*)::BIGINT AS n FROM application_train WHERE NAME_FAMILY_STATUS IS NOT NULL GROUP BY NAME_FAMILY_STATUS
UNION ALL
SELECT 'NAME_CONTRACT_TYPE' AS "column", NAME_CONTRACT_TYPE AS value, count(*)::BIGINT AS n FROM application_train WHERE NAME_CONTRACT_TYPE IS NOT NULL GROUP BY NAME_CONTRACT_TYPE
UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS "column", NAME_EDUCATION_TYPE AS value, count(*)::BIGINT AS n FROM application_train WHERE NAME_EDUCATION_TYPE IS NOT NULL GROUP BY NAME_EDUCATION_TYPE
UNION ALL
SELECT 'OCCUPATION_TYPE' AS "column", OCCUPATION_TYPE AS value, count(*)::BIGINT AS n FROM application_train WHERE OCCUPATION_TYPE IS NOT NULL GROUP BY OCCUPATION_TYPE

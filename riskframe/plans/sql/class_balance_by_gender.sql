SELECT CODE_GENDER, TARGET, count(*)::BIGINT AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY CODE_GENDER) AS share
FROM application_train WHERE CODE_GENDER IN ('M', 'F') GROUP BY CODE_GENDER, TARGET

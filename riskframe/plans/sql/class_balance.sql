SELECT TARGET, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share
FROM application_train GROUP BY TARGET

SELECT keyword, CAST(count(DISTINCT client_id) AS BIGINT) AS n_clients, CAST(count(*) AS BIGINT) AS n_records
FROM tagged GROUP BY 1

SELECT client_id, keyword, CAST(count(*) AS BIGINT) AS n_records, max(log_day) AS last_day
FROM tagged GROUP BY 1, 2

SELECT client_id, keyword, min(log_day) AS first_day, max(log_day) AS last_day,
       CAST(count(DISTINCT log_day) AS BIGINT) AS n_days
FROM tagged GROUP BY 1, 2

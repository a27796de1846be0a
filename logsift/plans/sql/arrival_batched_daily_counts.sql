SELECT log_day, client_id, keyword, CAST(count(*) AS BIGINT) AS n_records FROM tagged GROUP BY 1, 2, 3

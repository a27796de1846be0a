SELECT client_id, any_value(keyword) AS keyword, CAST(sum(n_records) AS BIGINT) AS n_records
FROM freq GROUP BY 1 HAVING count(*) = 1

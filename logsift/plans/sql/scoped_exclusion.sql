SELECT client_id, CAST(sum(n) AS BIGINT) AS n_records
FROM (SELECT client_id, file_name, count(*) FILTER (WHERE inc) AS n FROM valid WHERE inc OR exc
      GROUP BY client_id, file_name HAVING n > 0 AND NOT bool_or(exc))
GROUP BY 1

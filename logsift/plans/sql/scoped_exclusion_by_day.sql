SELECT client_id, CAST(sum(n) AS BIGINT) AS n_records, CAST(count(*) AS BIGINT) AS n_days
FROM (SELECT client_id, log_day, count(*) FILTER (WHERE inc) AS n FROM valid WHERE inc OR exc
      GROUP BY client_id, log_day HAVING n > 0 AND NOT bool_or(exc))
GROUP BY 1

SELECT client_id, n_records FROM (
  SELECT client_id, CAST(count(*) FILTER (WHERE inc) AS BIGINT) AS n_records, bool_or(exc) AS is_vetoed
  FROM valid
  WHERE (inc OR exc) AND log_day BETWEEN (SELECT max(log_day) FROM lines) - INTERVAL 6 DAY AND (SELECT max(log_day) FROM lines)
  GROUP BY 1)
WHERE n_records > 0 AND NOT is_vetoed

SELECT file_name, log_day, arrived_at,
       CAST((epoch_us(arrived_at) - epoch_us(CAST(log_day AS TIMESTAMP) + INTERVAL 1 DAY)) / 3.6e9 AS DOUBLE) AS hours_late,
       n_lines
FROM (SELECT file_name, max(ingest_ts) AS arrived_at, CAST(count(*) AS BIGINT) AS n_lines,
             TRY_CAST(regexp_extract(file_name, '^[^/]*/(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS log_day
      FROM access_lines GROUP BY 1)
WHERE arrived_at > CAST(log_day AS TIMESTAMP) + INTERVAL 2 DAY

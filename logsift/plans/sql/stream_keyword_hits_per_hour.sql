SELECT date_trunc('hour', ingest_ts) AS window_start, keyword, CAST(count(*) AS BIGINT) AS n_records
FROM tagged GROUP BY 1, 2

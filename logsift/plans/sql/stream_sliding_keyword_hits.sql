SELECT date_trunc('hour', ingest_ts) - to_hours(h) AS window_start, keyword, CAST(count(*) AS BIGINT) AS n_records
FROM tagged, range(0, 6) t(h) GROUP BY 1, 2

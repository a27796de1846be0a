SELECT log_day, keyword, CAST(count(*) AS BIGINT) AS n_records FROM tagged
WHERE ingest_ts < CAST(log_day AS TIMESTAMP) + INTERVAL 3 DAY GROUP BY 1, 2

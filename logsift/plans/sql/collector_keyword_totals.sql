SELECT collector, keyword, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(DISTINCT file_name) AS BIGINT) AS n_files
FROM tagged GROUP BY 1, 2

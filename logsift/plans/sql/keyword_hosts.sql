, hosted AS (SELECT *, regexp_extract(lc, '://([^/:?#|\\]*)', 1) AS host FROM tagged)
SELECT keyword, host, CAST(count(*) AS BIGINT) AS n_records, CAST(count(DISTINCT client_id) AS BIGINT) AS n_clients,
       contains(host, keyword) AS in_host
FROM hosted GROUP BY keyword, host

, before AS (
  SELECT DISTINCT substr(line, 1, 32) AS client_id, regexp_extract(line, ' \t ([a-z]+)\t', 1) AS keyword FROM earlier_counts
  WHERE run_name = (SELECT max(run_name) FROM earlier_counts)
    AND regexp_full_match(line, '[a-zA-Z0-9]{32} \t (qunar|elong|tuniu|ly|ctrip)\t[0-9]{1,18}')
)
SELECT keyword, CAST(count(*) FILTER (WHERE b.client_id IS NULL) AS BIGINT) AS n_new,
       CAST(count(*) FILTER (WHERE f.client_id IS NULL) AS BIGINT) AS n_gone,
       CAST(count(*) FILTER (WHERE f.client_id IS NOT NULL AND b.client_id IS NOT NULL) AS BIGINT) AS n_stayed
FROM freq f FULL JOIN before b USING (client_id, keyword) GROUP BY 1

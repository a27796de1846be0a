SELECT reason, CAST(count(*) AS BIGINT) AS n_records, CAST(count(DISTINCT client_id) AS BIGINT) AS n_ids
FROM (SELECT client_id, CASE WHEN client_id IS NULL THEN 'missing'
                             WHEN length(client_id) <> 32 THEN 'length'
                             ELSE 'characters' END AS reason
      FROM hits WHERE any_k AND NOT is_valid)
GROUP BY 1

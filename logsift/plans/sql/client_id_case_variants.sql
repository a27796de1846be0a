SELECT upper(client_id) AS id_upper, list_sort(list(DISTINCT client_id)) AS spellings,
       CAST(count(*) AS BIGINT) AS n_records
FROM valid GROUP BY 1 HAVING count(DISTINCT client_id) >= 2

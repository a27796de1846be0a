SELECT client_id, keyword, CAST(count(*) AS BIGINT) AS n_records
FROM (SELECT DISTINCT file_name, byte_offset, record_index, client_id, keyword FROM tagged)
GROUP BY 1, 2

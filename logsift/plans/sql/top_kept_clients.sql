SELECT CAST(row_number() OVER (ORDER BY n_records DESC, client_id) AS INTEGER) AS rank, client_id, n_records
FROM kept ORDER BY n_records DESC, client_id LIMIT 100

SELECT concat(client_id, chr(9), n_records) AS line FROM kept

SELECT file_name, byte_offset, record_index, record, client_id, is_valid,
       (client_id IS NULL AND any_k) AS is_malformed
FROM hits

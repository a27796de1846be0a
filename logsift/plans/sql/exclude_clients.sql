SELECT file_name, byte_offset, record_index, client_id FROM valid
WHERE client_id NOT IN (SELECT client_id FROM valid WHERE exc)

SELECT file_name, byte_offset, record_index, client_id, exc AS is_excluded FROM valid

SELECT file_name, byte_offset, record_index, client_id, keyword FROM tagged

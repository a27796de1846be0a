SELECT file_name, byte_offset, record_index, record FROM hits WHERE any_k AND client_id IS NULL

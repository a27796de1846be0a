SELECT file_name, byte_offset, record_index, record, ingest_ts FROM hits WHERE any_k AND client_id IS NULL

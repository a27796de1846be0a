SELECT DISTINCT file_name, byte_offset, line, ingest_ts FROM access_lines

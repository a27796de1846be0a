SELECT file_name, byte_offset, record_index, record FROM records

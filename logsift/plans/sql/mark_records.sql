SELECT file_name, byte_offset, record_index, client_id, 1 AS mark FROM valid WHERE inc
UNION ALL
SELECT file_name, byte_offset, record_index, client_id, 0 AS mark FROM valid WHERE exc

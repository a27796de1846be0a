SELECT client_id, n_records FROM (
  SELECT client_id, CAST(count(*) FILTER (WHERE inc) AS BIGINT) AS n_records, bool_or(exc) AS is_vetoed
  FROM (SELECT DISTINCT file_name, byte_offset, record_index, client_id, inc, exc FROM valid WHERE inc OR exc)
  GROUP BY 1)
WHERE n_records > 0 AND NOT is_vetoed

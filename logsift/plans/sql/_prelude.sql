-- Shared steps of the reference SQL (DuckDB).  Lines of hidden files are
-- dropped; every line keeps a row id so repeated rows stay distinct.
-- chr(304) is a capital I with dot above; Unicode lower-cases it to 'i' plus
-- a combining dot above (chr(775)), which DuckDB's lower does not.
lines AS (
  SELECT row_number() OVER () AS rid, file_name, byte_offset, line, ingest_ts,
         TRY_CAST(regexp_extract(file_name, '^[^/]*/(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS log_day,
         split_part(file_name, '/', 1) AS collector
  FROM access_lines
  WHERE NOT regexp_matches(file_name, '(^|/)[_.][^/]*$')
), records AS (
  SELECT rid, file_name, byte_offset, ingest_ts, log_day, collector,
         unnest(recs) AS record, CAST(unnest(range(1, len(recs) + 1)) AS INTEGER) AS record_index
  FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS recs FROM lines WHERE line IS NOT NULL)
), parsed AS (
  SELECT *, lower(replace(record, chr(304), 'i' || chr(775))) AS lc,
         NULLIF(regexp_extract(record, '^[|\\]*[^|\\]+[|\\]+([^|\\]+)', 1), '') AS client_id
  FROM records
), hits AS (
  SELECT *, coalesce(regexp_full_match(client_id, '[a-zA-Z0-9]{32}'), false) AS is_valid,
         contains(lc, 'qunar') OR contains(lc, 'elong') OR contains(lc, 'tuniu') OR contains(lc, 'ly') AS inc,
         contains(lc, 'ctrip') AS exc,
         contains(lc, 'qunar') OR contains(lc, 'elong') OR contains(lc, 'tuniu') OR contains(lc, 'ly')
           OR contains(lc, 'ctrip') AS any_k
  FROM parsed
), valid AS (
  SELECT * FROM hits WHERE is_valid
), tagged AS (
  SELECT v.*, k.keyword
  FROM valid v JOIN (VALUES ('qunar'), ('elong'), ('tuniu'), ('ly'), ('ctrip')) k(keyword)
    ON contains(v.lc, k.keyword)
), freq AS (
  SELECT client_id, keyword, CAST(count(*) AS BIGINT) AS n_records FROM tagged GROUP BY 1, 2
), summary AS (
  SELECT client_id, CAST(count(*) FILTER (WHERE inc) AS BIGINT) AS n_records, bool_or(exc) AS is_vetoed
  FROM valid WHERE inc OR exc GROUP BY 1
), kept AS (
  SELECT client_id, n_records FROM summary WHERE n_records > 0 AND NOT is_vetoed
)

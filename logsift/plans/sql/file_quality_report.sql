SELECT l.file_name, regexp_matches(l.file_name, '(^|/)[_.][^/]*$') AS is_hidden,
       CAST(l.n_rows AS BIGINT) AS n_rows, CAST(l.n_null AS BIGINT) AS n_null, CAST(l.n_blank AS BIGINT) AS n_blank,
       CAST(coalesce(r.n_records, 0) AS BIGINT) AS n_records, CAST(coalesce(r.n_valid, 0) AS BIGINT) AS n_valid,
       CAST(coalesce(r.n_malformed, 0) AS BIGINT) AS n_malformed, CAST(coalesce(r.n_bad, 0) AS BIGINT) AS n_bad_id_hits
FROM (SELECT file_name, count(*) AS n_rows, count(*) FILTER (WHERE line IS NULL) AS n_null,
             count(*) FILTER (WHERE line IS NOT NULL AND len(regexp_extract_all(line, '[^ \t\n\r\f]+')) = 0) AS n_blank
      FROM access_lines GROUP BY 1) l
LEFT JOIN (
  SELECT file_name, count(*) AS n_records, count(*) FILTER (WHERE v) AS n_valid,
         count(*) FILTER (WHERE k AND cid IS NULL) AS n_malformed,
         count(*) FILTER (WHERE k AND cid IS NOT NULL AND NOT v) AS n_bad
  FROM (SELECT file_name, cid, coalesce(regexp_full_match(cid, '[a-zA-Z0-9]{32}'), false) AS v,
               contains(lc, 'qunar') OR contains(lc, 'elong') OR contains(lc, 'tuniu') OR contains(lc, 'ly')
                 OR contains(lc, 'ctrip') AS k
        FROM (SELECT file_name, NULLIF(regexp_extract(record, '^[|\\]*[^|\\]+[|\\]+([^|\\]+)', 1), '') AS cid,
                     lower(replace(record, chr(304), 'i' || chr(775))) AS lc
              FROM (SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS record
                    FROM access_lines WHERE line IS NOT NULL)))
  GROUP BY 1) r ON l.file_name = r.file_name

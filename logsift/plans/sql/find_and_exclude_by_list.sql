SELECT list_name, client_id, n_records FROM (
  WITH pieces AS (
    SELECT DISTINCT list_name, role, piece
    FROM (SELECT list_name, role,
                 unnest(CASE WHEN role = 'include' THEN regexp_split_to_array(keyword, '[ \t\n\r\f]')
                             ELSE string_split(keyword, chr(10)) END) AS piece
          FROM (SELECT DISTINCT * FROM keyword_lists) WHERE keyword IS NOT NULL)
    WHERE piece <> '' AND role IN ('include', 'exclude')
  ), flagged AS (
    SELECT p.list_name, v.rid, v.record_index, v.client_id,
           bool_or(p.role = 'include') AS inc, bool_or(p.role = 'exclude') AS exc
    FROM valid v JOIN pieces p ON contains(v.lc, p.piece)
    GROUP BY 1, 2, 3, 4
  )
  SELECT list_name, client_id, CAST(count(*) FILTER (WHERE inc) AS BIGINT) AS n_records, bool_or(exc) AS is_vetoed
  FROM flagged GROUP BY 1, 2)
WHERE n_records > 0 AND NOT is_vetoed

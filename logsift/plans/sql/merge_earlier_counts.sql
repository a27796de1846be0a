SELECT client_id, keyword, CAST(sum(n) AS BIGINT) AS n_records FROM (
  SELECT client_id, keyword, n_records AS n FROM freq
  UNION ALL
  SELECT regexp_extract(line, '([a-zA-Z0-9]{32}) \t ([^ \t\n\r\f\v]+)\t([0-9]{1,18})', 1),
         regexp_extract(line, '([a-zA-Z0-9]{32}) \t ([^ \t\n\r\f\v]+)\t([0-9]{1,18})', 2),
         CAST(regexp_extract(line, '([a-zA-Z0-9]{32}) \t ([^ \t\n\r\f\v]+)\t([0-9]{1,18})', 3) AS BIGINT)
  FROM (SELECT DISTINCT run_name, part_file, line FROM earlier_counts)
  WHERE regexp_full_match(line, '([a-zA-Z0-9]{32}) \t ([^ \t\n\r\f\v]+)\t([0-9]{1,18})'))
GROUP BY 1, 2

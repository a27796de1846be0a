SELECT p.list_name, v.client_id, p.piece AS keyword,
       CAST(count(*) * any_value(p.times) AS BIGINT) AS n_records
FROM valid v
JOIN (SELECT list_name, piece, count(*) AS times
      FROM (SELECT list_name, unnest(string_split(keyword, chr(10))) AS piece
            FROM (SELECT DISTINCT * FROM keyword_lists) WHERE keyword IS NOT NULL AND role = 'frequency')
      WHERE piece <> '' GROUP BY 1, 2) p
  ON contains(v.lc, p.piece)
GROUP BY 1, 2, 3

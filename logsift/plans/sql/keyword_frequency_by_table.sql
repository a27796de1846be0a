SELECT v.client_id, p.piece AS keyword,
       CAST(count(*) * any_value(p.times) AS BIGINT) AS n_records
FROM valid v
JOIN (SELECT piece, count(*) AS times
      FROM (SELECT unnest(string_split(keyword, chr(10))) AS piece
            FROM keyword_catalog WHERE keyword IS NOT NULL AND role = 'frequency')
      WHERE piece <> '' GROUP BY 1) p
  ON contains(v.lc, p.piece)
GROUP BY 1, 2

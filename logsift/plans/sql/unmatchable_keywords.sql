SELECT * FROM (
  SELECT list_name, role, position, piece AS keyword,
         CASE WHEN piece IS NULL OR piece = '' THEN 'empty'
              WHEN regexp_matches(piece, '[ \t\n\r\f]') THEN 'whitespace'
              WHEN lower(piece) <> piece THEN 'case' END AS reason
  FROM (SELECT list_name, role, position,
               unnest(CASE WHEN role = 'include' THEN regexp_split_to_array(keyword, '[ \t\n\r\f]')
                           ELSE string_split(keyword, chr(10)) END) AS piece
        FROM (SELECT DISTINCT * FROM keyword_lists) WHERE keyword IS NOT NULL
        UNION ALL
        SELECT list_name, role, position, NULL FROM (SELECT DISTINCT * FROM keyword_lists) WHERE keyword IS NULL))
WHERE reason IS NOT NULL

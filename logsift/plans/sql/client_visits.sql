, timed AS (
  SELECT client_id, lc, try_strptime(t, '%Y%m%d%H%M%S') AS t
  FROM (SELECT *, regexp_extract(record, '^[|\\]*[^|\\]+[|\\]+[^|\\]+[|\\]+([^|\\]+)', 1) AS t FROM valid WHERE any_k)
  WHERE regexp_full_match(t, '[0-9]{14}') AND try_strptime(t, '%Y%m%d%H%M%S') IS NOT NULL
), begun AS (
  SELECT *, CASE WHEN t > lag(t) OVER (PARTITION BY client_id ORDER BY t) + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS begins FROM timed
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY client_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM begun
)
SELECT client_id, min(t) AS visit_start, max(t) AS visit_end, CAST(count(*) AS BIGINT) AS n_records,
       string_split(concat_ws(',',
         CASE WHEN bool_or(contains(lc, 'ctrip')) THEN 'ctrip' END, CASE WHEN bool_or(contains(lc, 'elong')) THEN 'elong' END,
         CASE WHEN bool_or(contains(lc, 'ly')) THEN 'ly' END, CASE WHEN bool_or(contains(lc, 'qunar')) THEN 'qunar' END,
         CASE WHEN bool_or(contains(lc, 'tuniu')) THEN 'tuniu' END), ',') AS keywords
FROM numbered GROUP BY client_id, visit

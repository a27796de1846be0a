SELECT client_id, CAST(count(*) FILTER (WHERE inc) AS BIGINT) AS n_included,
       CAST(count(*) FILTER (WHERE exc) AS BIGINT) AS n_excluded
FROM valid WHERE inc OR exc GROUP BY 1 HAVING n_included > 0 AND n_excluded > 0

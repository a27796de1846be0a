, active AS (SELECT DISTINCT keyword, client_id, log_day FROM tagged)
, firsts AS (SELECT keyword, client_id, min(log_day) AS first_day FROM active GROUP BY 1, 2)
SELECT keyword, first_day, CAST(log_day - first_day AS INTEGER) AS days_later, CAST(count(*) AS BIGINT) AS n_clients
FROM active JOIN firsts USING (keyword, client_id) GROUP BY 1, 2, 3

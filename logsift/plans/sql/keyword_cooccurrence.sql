SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, CAST(count(*) AS BIGINT) AS n_clients
FROM (SELECT DISTINCT client_id, keyword FROM tagged) a
JOIN (SELECT DISTINCT client_id, keyword FROM tagged) b ON a.client_id = b.client_id AND a.keyword < b.keyword
GROUP BY 1, 2

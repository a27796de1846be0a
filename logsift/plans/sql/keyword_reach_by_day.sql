SELECT log_day, keyword, CAST(count(DISTINCT client_id) AS BIGINT) AS n_clients FROM tagged GROUP BY 1, 2

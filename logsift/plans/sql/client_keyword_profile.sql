SELECT client_id,
       CAST(count(*) FILTER (WHERE contains(lc, 'qunar')) AS BIGINT) AS qunar,
       CAST(count(*) FILTER (WHERE contains(lc, 'elong')) AS BIGINT) AS elong,
       CAST(count(*) FILTER (WHERE contains(lc, 'tuniu')) AS BIGINT) AS tuniu,
       CAST(count(*) FILTER (WHERE contains(lc, 'ly')) AS BIGINT) AS ly,
       CAST(count(*) FILTER (WHERE contains(lc, 'ctrip')) AS BIGINT) AS ctrip,
       CAST(count(*) AS BIGINT) AS n_any
FROM valid WHERE any_k GROUP BY 1

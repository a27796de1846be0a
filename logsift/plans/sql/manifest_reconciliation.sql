SELECT coalesce(l.file_name, f.file_name) AS file_name,
       CASE WHEN f.file_name IS NULL THEN 'unlisted' ELSE 'empty' END AS status,
       CAST(coalesce(l.n, 0) AS BIGINT) AS n_lines, CAST(coalesce(f.n, 0) AS BIGINT) AS n_listings
FROM (SELECT file_name, count(*) AS n FROM access_lines GROUP BY 1) l
FULL OUTER JOIN (SELECT file_name, count(*) AS n FROM log_files GROUP BY 1) f ON l.file_name = f.file_name
WHERE l.file_name IS NULL OR f.file_name IS NULL

SELECT DISTINCT run_name, part_file, line FROM earlier_counts
WHERE NOT coalesce(regexp_full_match(line, '([a-zA-Z0-9]{32}) \t ([^ \t\n\r\f\v]+)\t([0-9]{1,18})'), false)

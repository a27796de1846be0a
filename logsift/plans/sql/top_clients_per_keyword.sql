SELECT keyword, CAST(rank AS INTEGER) AS rank, client_id, n_records FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY n_records DESC, client_id) AS rank FROM freq)
WHERE rank <= 10

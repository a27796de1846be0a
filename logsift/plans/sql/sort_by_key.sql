SELECT * FROM freq ORDER BY client_id, keyword

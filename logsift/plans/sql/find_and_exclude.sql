SELECT * FROM kept

SELECT * FROM freq

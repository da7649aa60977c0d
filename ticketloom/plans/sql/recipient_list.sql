SELECT * FROM audiences

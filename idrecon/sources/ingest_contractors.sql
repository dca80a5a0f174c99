SELECT * FROM conformed_contractors

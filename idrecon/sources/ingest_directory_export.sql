SELECT * FROM conformed_directory

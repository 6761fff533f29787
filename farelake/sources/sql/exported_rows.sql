SELECT * FROM conformed_fact

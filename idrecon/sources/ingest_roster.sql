SELECT * FROM conformed_roster

SELECT *, server_id AS server_name FROM hourly

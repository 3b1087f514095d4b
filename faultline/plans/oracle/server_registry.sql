SELECT server_id, first_seen_at, last_seen_at, server_name FROM servers

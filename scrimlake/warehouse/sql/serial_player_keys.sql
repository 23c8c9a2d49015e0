SELECT player_name, row_number() OVER (ORDER BY min(record_id)) AS serial_key, min(record_id) AS first_record_id
FROM raw_game_players
WHERE player_name <> ''
GROUP BY player_name

WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY game_url, player_name, champion ORDER BY scraped_at, record_id) AS seq,
        count(*) OVER (PARTITION BY game_url, player_name, champion) AS records
    FROM raw_game_players
)
SELECT game_url, player_name, champion, oldest.game_number, oldest.team_side, oldest.player_role,
    newest.kills, newest.deaths, newest.assists, newest.cs, newest.gold_earned, newest.damage_dealt,
    newest.wards_placed, newest.wards_killed, newest.vision_score
FROM ranked AS oldest JOIN ranked AS newest USING (game_url, player_name, champion)
WHERE oldest.seq = 1 AND newest.seq = newest.records

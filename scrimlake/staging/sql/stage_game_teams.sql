WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY game_url, team ORDER BY scraped_at, record_id) AS seq,
        count(*) OVER (PARTITION BY game_url, team) AS records
    FROM raw_game_teams
)
SELECT game_url, team, oldest.team_side, newest.game_result, newest.kills, newest.towers, oldest.dragons,
    oldest.barons, newest.gold, oldest.first_blood, oldest.first_tower, oldest.dragon_types, oldest.bans, oldest.picks,
    CASE
        WHEN regexp_full_match(newest.game_time, '[0-9]{1,3}:[0-9]{2}')
        THEN split_part(newest.game_time, ':', 1)::INTEGER * 60 + split_part(newest.game_time, ':', 2)::INTEGER
    END AS duration_seconds
FROM ranked AS oldest JOIN ranked AS newest USING (game_url, team)
WHERE oldest.seq = 1 AND newest.seq = newest.records

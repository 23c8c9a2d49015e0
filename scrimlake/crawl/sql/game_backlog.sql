-- uses: match_games, stage_game_teams, stage_game_players
SELECT *
FROM (
    SELECT game_url, tournament_name,
        (SELECT count(*) FROM stage_game_teams WHERE game_url = games.game_url) AS sides,
        (SELECT count(*) FROM stage_game_players WHERE game_url = games.game_url) AS line_count,
        (SELECT count(*) FROM site_pages WHERE url = games.game_url) AS fetches,
        CASE
            WHEN game_url IN (SELECT url FROM site_pages WHERE http_status = 200 AND html <> '') THEN 'stored'
            WHEN game_url IN (SELECT url FROM site_pages) THEN 'failed'
            ELSE 'unfetched'
        END AS page_state
    FROM match_games AS games
)
WHERE sides < 2 OR line_count < 10

-- uses: player_game_facts
WITH numbered AS (
    SELECT *, game_result = 'WIN' AS won,
        row_number() OVER (PARTITION BY player_name ORDER BY match_date, game_number, game_url, champion) AS career_game
    FROM player_game_facts
    WHERE match_date IS NOT NULL AND game_result IS NOT NULL
)
SELECT player_name, career_game, game_url, champion, match_date,
    sum(kills::BIGINT + assists) OVER recent / coalesce(nullif(sum(deaths) OVER recent, 0), 1) AS form_kda,
    100 * avg(won::INTEGER) OVER recent AS form_win_pct,
    career_game - max(CASE WHEN won THEN 0 ELSE career_game END) OVER career AS win_streak
FROM numbered
WINDOW career AS (PARTITION BY player_name ORDER BY career_game),
    recent AS (PARTITION BY player_name ORDER BY career_game ROWS 9 PRECEDING)

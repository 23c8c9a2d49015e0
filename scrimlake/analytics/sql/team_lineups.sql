-- uses: player_game_facts
WITH sides AS (
    SELECT game_url, team_side, team, game_result, match_date, list(player_name ORDER BY player_name) AS players
    FROM player_game_facts
    WHERE team IS NOT NULL
    GROUP BY ALL
    HAVING count(*) = 5 AND count(DISTINCT player_name) = 5
)
SELECT team, players, count(*) AS games, count(*) FILTER (game_result = 'WIN') AS wins, 100 * wins / games AS win_pct,
    min(match_date) AS first_date, max(match_date) AS last_date
FROM sides
GROUP BY team, players

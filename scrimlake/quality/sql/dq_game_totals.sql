-- uses: stage_game_teams, stage_game_players
WITH line_kills AS (
    SELECT game_url, team_side, sum(kills) AS line_kills
    FROM stage_game_players
    GROUP BY ALL
), of_sides AS (
    SELECT game_url, count(*) AS sides,
        [count(*), count(*) FILTER (team_side = 'blue'), count(*) FILTER (team_side = 'red')] <> [2, 1, 1] AS bad_sides,
        count(*) FILTER (game_result = 'WIN') <> 1 AS bad_winner,
        bool_or(kills <> line_kills) AS bad_kills
    FROM stage_game_teams LEFT JOIN line_kills USING (game_url, team_side)
    GROUP BY game_url
), of_lines AS (
    SELECT game_url, count(*) AS line_count,
        [count(*), count(*) FILTER (team_side = 'blue'), count(*) FILTER (team_side = 'red')] <> [10, 5, 5] AS uneven
    FROM stage_game_players
    GROUP BY game_url
), games AS (
    SELECT game_url, coalesce(sides, 0) AS sides, coalesce(line_count, 0) AS line_count,
        coalesce(bad_sides, true) AS bad_sides, coalesce(bad_winner, true) AS bad_winner,
        coalesce(uneven, true) AS bad_lineup, coalesce(bad_kills, false) AS bad_kills
    FROM of_sides FULL JOIN of_lines USING (game_url)
)
SELECT *
FROM games
WHERE bad_sides OR bad_winner OR bad_lineup OR bad_kills

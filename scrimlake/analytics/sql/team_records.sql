-- uses: match_results, stage_game_teams
WITH played AS (
    SELECT team, true AS is_match, NULL AS team_side, winner = team AS won FROM match_results
    UNION ALL
    SELECT team, false, team_side, game_result = 'WIN' FROM stage_game_teams WHERE team <> ''
)
SELECT team,
    count(*) FILTER (is_match) AS match_count,
    count(*) FILTER (is_match AND won) AS match_wins,
    100 * match_wins / nullif(match_count, 0) AS match_win_pct,
    count(*) FILTER (team_side = 'blue') AS blue_games,
    count(*) FILTER (team_side = 'blue' AND won) AS blue_wins,
    100 * blue_wins / nullif(blue_games, 0) AS blue_win_pct,
    count(*) FILTER (team_side = 'red') AS red_games,
    count(*) FILTER (team_side = 'red' AND won) AS red_wins,
    100 * red_wins / nullif(red_games, 0) AS red_win_pct
FROM played
GROUP BY team

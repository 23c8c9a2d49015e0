-- uses: match_games, matches_without_ids, stage_game_teams
SELECT games.game_url, match_name, tournament_name, match_date, game_number,
    blue.team AS blue_team,
    red.team AS red_team,
    CASE
        WHEN blue.game_result = 'WIN' AND red.game_result <> 'WIN' THEN blue.team
        WHEN red.game_result = 'WIN' AND blue.game_result <> 'WIN' THEN red.team
    END AS winner_team,
    coalesce(blue.duration_seconds, red.duration_seconds) AS duration_seconds
FROM match_games AS games
JOIN matches_without_ids USING (match_name, tournament_name, match_date)
JOIN stage_game_teams AS blue ON blue.game_url = games.game_url AND blue.team_side = 'blue'
JOIN stage_game_teams AS red ON red.game_url = games.game_url AND red.team_side = 'red'
WHERE games.game_url IN (SELECT game_url FROM stage_game_teams GROUP BY game_url HAVING count(*) = 2)
    AND blue.team IN (SELECT team_name FROM teams_without_ids)
    AND red.team IN (SELECT team_name FROM teams_without_ids)

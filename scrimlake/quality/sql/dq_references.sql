-- uses: tournaments_etl, stage_players, stage_teams, match_games, stage_game_teams, stage_game_players
WITH dangling AS (
    SELECT 'match_tournament' AS reference_name, tournament_name AS missing_value
    FROM stage_matches ANTI JOIN tournaments_etl USING (tournament_name)
    UNION ALL SELECT 'match_team', team1 FROM stage_matches ANTI JOIN stage_teams ON team1 = team_name
    UNION ALL SELECT 'match_team', team2 FROM stage_matches ANTI JOIN stage_teams ON team2 = team_name
    UNION ALL SELECT 'match_winner', winner FROM stage_matches ANTI JOIN stage_teams ON winner = team_name
    UNION ALL SELECT 'side_team', team FROM stage_game_teams ANTI JOIN stage_teams ON team = team_name
    UNION ALL SELECT 'side_game', game_url FROM stage_game_teams ANTI JOIN match_games USING (game_url)
    UNION ALL SELECT 'line_game', game_url FROM stage_game_players ANTI JOIN stage_game_teams USING (game_url)
    UNION ALL SELECT 'line_player', player_name FROM stage_game_players ANTI JOIN stage_players USING (player_name)
)
SELECT reference_name, missing_value, count(*) AS mentions
FROM dangling
WHERE missing_value IS NOT NULL
GROUP BY ALL

-- uses: stage_game_players, stage_game_teams, match_games, tournaments_etl
WITH sides AS (
    SELECT game_url, team_side, team, game_result, duration_seconds
    FROM stage_game_teams
    QUALIFY count(*) OVER (PARTITION BY game_url, team_side) = 1
)
SELECT game_url, player_name, champion, team_side, player_role, kills, deaths, assists, cs, gold_earned, damage_dealt,
    team, game_result, sides.duration_seconds, tournament_name, match_date, patch, match_games.game_number, season
FROM stage_game_players
LEFT JOIN sides USING (game_url, team_side)
LEFT JOIN match_games USING (game_url)
LEFT JOIN tournaments_etl USING (tournament_name)

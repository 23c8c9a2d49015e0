-- uses: stage_game_teams, stage_game_players
SELECT champion_name
FROM (
    SELECT unnest(picks) AS champion_name FROM stage_game_teams
    UNION SELECT unnest(bans) FROM stage_game_teams
    UNION SELECT champion FROM stage_game_players
)
WHERE champion_name <> ''

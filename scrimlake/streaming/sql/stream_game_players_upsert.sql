-- uses: stage_game_players
SELECT *
FROM stage_game_players

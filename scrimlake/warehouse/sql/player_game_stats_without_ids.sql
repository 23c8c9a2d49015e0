-- uses: stage_game_players, stage_players, games_without_ids
SELECT game_url, player_name, champion, team AS team_name, game_result, lines.kills, deaths, assists, cs,
    gold_earned, damage_dealt, wards_placed, wards_killed, vision_score
FROM stage_game_players AS lines JOIN stage_game_teams USING (game_url, team_side)
WHERE game_url IN (SELECT game_url FROM games_without_ids)
    AND player_name IN (SELECT player_name FROM stage_players)
    AND champion <> ''

-- uses: games_without_ids
SELECT *
FROM (
    SELECT game_url, team AS team_name, generate_subscripts(bans, 1)::INTEGER AS ban_order, unnest(bans) AS champion
    FROM stage_game_teams
    WHERE game_url IN (SELECT game_url FROM games_without_ids)
)
WHERE champion <> '' AND ban_order <= 5

-- uses: player_game_facts
SELECT player_name, tournament_name, count(*) AS games, sum(duration_seconds)::BIGINT AS seconds_played,
    60 * sum(gold_earned) / sum(duration_seconds) FILTER (gold_earned IS NOT NULL) AS gpm,
    60 * sum(damage_dealt) / sum(duration_seconds) FILTER (damage_dealt IS NOT NULL) AS dpm,
    60 * sum(cs) / sum(duration_seconds) FILTER (cs IS NOT NULL) AS csm
FROM player_game_facts
WHERE tournament_name IS NOT NULL AND duration_seconds > 0
GROUP BY ALL

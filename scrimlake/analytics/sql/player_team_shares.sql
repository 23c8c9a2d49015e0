-- uses: player_game_facts, stage_game_players, stage_game_teams
WITH lines AS (
    SELECT facts.*, vision_score, wards_placed, wards_killed, sides.kills AS side_kills,
        facts.kills::BIGINT + facts.assists AS takedowns,
        sum(facts.damage_dealt) OVER side AS side_damage,
        sum(facts.gold_earned) OVER side AS side_gold,
        count(*) OVER side = 5 AS has_five,
        has_five AND [facts.kills, facts.deaths, facts.assists] IS DISTINCT FROM [0, 0, 0]
            AND takedowns BETWEEN 0 AND side_kills AS kills_count,
        has_five AND count(facts.damage_dealt) OVER side = 5
            AND facts.damage_dealt BETWEEN 0 AND side_damage AS damage_counts,
        has_five AND count(facts.gold_earned) OVER side = 5 AND facts.gold_earned BETWEEN 0 AND side_gold AS gold_counts
    FROM player_game_facts AS facts
    JOIN stage_game_players USING (game_url, player_name, champion)
    LEFT JOIN stage_game_teams AS sides USING (game_url, team)
    WHERE tournament_name IS NOT NULL
    WINDOW side AS (PARTITION BY game_url, facts.team_side)
)
SELECT player_name, tournament_name, count(*) AS games,
    100 * sum(takedowns) FILTER (kills_count) / nullif(sum(side_kills) FILTER (kills_count), 0)
        AS kill_participation_pct,
    count(*) FILTER (kills_count) AS kill_participation_games,
    100 * sum(damage_dealt) FILTER (damage_counts) / nullif(sum(side_damage) FILTER (damage_counts), 0) AS damage_pct,
    count(*) FILTER (damage_counts) AS damage_games,
    100 * sum(gold_earned) FILTER (gold_counts) / nullif(sum(side_gold) FILTER (gold_counts), 0) AS gold_pct,
    count(*) FILTER (gold_counts) AS gold_games,
    60 * sum(vision_score) FILTER (duration_seconds > 0)
        / sum(duration_seconds) FILTER (duration_seconds > 0 AND vision_score IS NOT NULL) AS vspm,
    60 * sum(wards_placed) FILTER (duration_seconds > 0)
        / sum(duration_seconds) FILTER (duration_seconds > 0 AND wards_placed IS NOT NULL) AS wpm,
    60 * sum(wards_killed) FILTER (duration_seconds > 0)
        / sum(duration_seconds) FILTER (duration_seconds > 0 AND wards_killed IS NOT NULL) AS wcpm
FROM lines
GROUP BY player_name, tournament_name

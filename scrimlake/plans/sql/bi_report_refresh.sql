-- uses: player_game_facts
WITH lines AS (
    SELECT player_game_facts.*, region, unnest(['player_performance', 'champion_performance']) AS page,
        unnest([player_name, champion]) AS name
    FROM player_game_facts LEFT JOIN tournaments_etl USING (tournament_name)
), levels AS (
    SELECT page,
        CASE grouping(season, region, tournament_name, player_role)
            WHEN 15 THEN 'all' WHEN 7 THEN 'season' WHEN 6 THEN 'role' WHEN 3 THEN 'region' ELSE 'tournament'
        END AS filter_level,
        season, region, tournament_name, player_role, name,
        count(*) AS games,
        100 * avg((game_result = 'WIN')::INTEGER) AS win_pct,
        (sum(kills) + sum(assists)) / coalesce(nullif(sum(deaths), 0), 1) AS kda,
        60 * sum(gold_earned) FILTER (duration_seconds > 0)
            / sum(duration_seconds) FILTER (duration_seconds > 0 AND gold_earned IS NOT NULL) AS gpm,
        60 * sum(damage_dealt) FILTER (duration_seconds > 0)
            / sum(duration_seconds) FILTER (duration_seconds > 0 AND damage_dealt IS NOT NULL) AS dpm,
        60 * sum(cs) FILTER (duration_seconds > 0) / sum(duration_seconds) FILTER (duration_seconds > 0) AS csm
    FROM lines
    WHERE name <> ''
    GROUP BY page, name, GROUPING SETS (ROLLUP (season, region, tournament_name), (season, player_role))
)
SELECT *
FROM levels
WHERE CASE filter_level
    WHEN 'all' THEN true
    WHEN 'season' THEN season IS NOT NULL
    WHEN 'region' THEN region IS NOT NULL
    WHEN 'tournament' THEN tournament_name IS NOT NULL
    ELSE player_role IN ('Top', 'Jungle', 'Mid', 'ADC', 'Support')
END

-- uses: tournaments_etl, stage_players, stage_teams, stage_matches, stage_game_teams, stage_game_players
WITH staged AS (
    SELECT 'tournament_staging' AS table_name, to_json(stored) AS fields FROM tournaments_etl AS stored
    UNION ALL SELECT 'players_staging', to_json(stored) FROM stage_players AS stored
    UNION ALL SELECT 'teams_staging', to_json(stored) FROM stage_teams AS stored
    UNION ALL SELECT 'matches_staging', to_json(stored) FROM stage_matches AS stored
    UNION ALL SELECT 'games_staging', to_json(stored) FROM stage_game_teams AS stored
    UNION ALL SELECT 'players_data_staging', to_json(stored) FROM stage_game_players AS stored
), cells AS (
    SELECT table_name, unnest(json_keys(fields)) AS column_name, unnest(fields -> '$.*') AS cell
    FROM staged
), typed AS (
    SELECT table_name, column_name, coalesce(json_type(cell), 'NULL') AS cell_type,
        CASE WHEN cell_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN cell::DOUBLE END AS figure
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (cell_type = 'NULL') AS nulls,
    100 * nulls / row_count AS null_pct, min(figure) AS min_value, max(figure) AS max_value
FROM typed
GROUP BY table_name, column_name

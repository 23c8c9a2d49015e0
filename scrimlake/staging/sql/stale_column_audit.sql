-- uses: match_records
WITH records AS (
    SELECT 'matches_staging' AS table_name, record_id, scraped_at,
        [match_name, tournament_name, match_date::VARCHAR] AS record_key,
        unnest(['score', 'winner', 'match_type', 'patch', 'bo']) AS column_name,
        unnest([score, winner, match_type, patch, bo::VARCHAR]) AS content
    FROM match_records
    UNION ALL
    SELECT 'games_staging', record_id, scraped_at, [game_url, team],
        unnest(['dragons', 'barons', 'dragon_types', 'bans', 'picks']),
        unnest([to_json(dragons), to_json(barons), to_json(dragon_types), to_json(bans), to_json(picks)])::VARCHAR
    FROM raw_game_teams
    WHERE team IS NOT NULL
    UNION ALL
    SELECT 'players_data_staging', record_id, scraped_at, [game_url, player_name, champion], 'team_side', team_side
    FROM raw_game_players
    WHERE player_name IS NOT NULL AND champion IS NOT NULL
), audited AS (
    SELECT table_name, column_name, count(DISTINCT record_id) AS records,
        first(content ORDER BY scraped_at, record_id)
            IS DISTINCT FROM last(content ORDER BY scraped_at, record_id) AS is_stale
    FROM records
    GROUP BY table_name, column_name, record_key
)
SELECT table_name, column_name, count(*) AS key_count, count(*) FILTER (records > 1) AS recrawled_keys,
    count(*) FILTER (is_stale) AS stale_keys
FROM audited
GROUP BY ALL

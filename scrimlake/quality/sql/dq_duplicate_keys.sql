WITH delivered AS (
    SELECT 'raw_teams' AS table_name, record_id, scraped_at, [team_name, region, season, split] AS record_key
    FROM raw_teams
    UNION ALL SELECT 'raw_matches', record_id, scraped_at, [match_name, tournament, match_date] FROM raw_matches
    UNION ALL SELECT 'raw_game_teams', record_id, scraped_at, [game_url, team] FROM raw_game_teams
    UNION ALL SELECT 'raw_game_players', record_id, scraped_at, [game_url, player_name, champion] FROM raw_game_players
), totals AS (
    SELECT table_name, count(*) AS row_count, count(*) - count(DISTINCT record_id) AS redelivered,
        count(DISTINCT record_id) FILTER (list_count(record_key) < len(record_key)) AS null_key_records
    FROM delivered
    GROUP BY table_name
), keyed AS (
    SELECT table_name, count(DISTINCT record_id) AS records, count(DISTINCT scraped_at) AS batches
    FROM delivered
    WHERE list_count(record_key) = len(record_key)
    GROUP BY table_name, record_key
)
SELECT totals.*, count(records) AS key_count, count(*) FILTER (records > 1) AS repeated_keys,
    count(*) FILTER (records > batches) AS batch_conflicts, coalesce(max(records), 0) AS max_records
FROM totals LEFT JOIN keyed USING (table_name)
GROUP BY ALL

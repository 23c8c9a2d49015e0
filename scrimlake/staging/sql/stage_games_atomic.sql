WITH records AS (
    SELECT DISTINCT 'side' AS kind, record_id, scraped_at, [game_url, team] AS record_key, team IS NULL AS is_bad
    FROM raw_game_teams
    UNION ALL
    SELECT DISTINCT 'line', record_id, scraped_at, [game_url, player_name, champion],
        player_name IS NULL OR champion IS NULL
    FROM raw_game_players
), batches AS (
    SELECT scraped_at,
        count(*) FILTER (kind = 'side') AS side_records,
        count(*) FILTER (kind = 'line') AS line_records,
        count(*) FILTER (is_bad) AS bad_records,
        bad_records = 0 AS is_committed
    FROM records
    GROUP BY scraped_at
), inserts AS (
    SELECT kind, min(scraped_at) AS scraped_at
    FROM records JOIN batches USING (scraped_at)
    WHERE is_committed
    GROUP BY kind, record_key
)
SELECT batches.*, count(*) FILTER (kind = 'side') AS sides_inserted, count(*) FILTER (kind = 'line') AS lines_inserted
FROM batches LEFT JOIN inserts USING (scraped_at)
GROUP BY ALL

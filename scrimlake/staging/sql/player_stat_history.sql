-- uses: player_records
WITH snapshots AS (
    SELECT *, to_json([games, winrate + 0.0, kda + 0.0, gpm + 0.0])::VARCHAR AS figures
    FROM player_records
    QUALIFY record_id = max(record_id) OVER (PARTITION BY player_name, season, split, scraped_at)
), openings AS (
    SELECT *
    FROM snapshots
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY player_name, season, split ORDER BY scraped_at)
)
SELECT player_name, season, split, row_number() OVER history::INTEGER AS version_no, scraped_at AS valid_from,
    lead(scraped_at) OVER history AS valid_to, games, winrate, kda, gpm
FROM openings
WINDOW history AS (PARTITION BY player_name, season, split ORDER BY scraped_at)

-- uses: match_records
WITH listed AS (
    SELECT scraped_at, record_id, unnest(game_urls) AS game_url, generate_subscripts(game_urls, 1) AS place
    FROM match_records
    WHERE seq = 1
), numbered AS (
    SELECT row_number() OVER (ORDER BY scraped_at, record_id, place) - 1 AS list_pos, game_url
    FROM listed
)
SELECT *, list_pos // 500 + 1 AS batch_no, (list_pos % 500)::INTEGER AS batch_pos
FROM numbered

WITH members AS (
    SELECT game_url, true AS is_side, min(scraped_at) AS seen_at
    FROM raw_game_teams
    WHERE team IS NOT NULL
    GROUP BY game_url, team
    UNION ALL
    SELECT game_url, false, min(scraped_at)
    FROM raw_game_players
    WHERE player_name IS NOT NULL AND champion IS NOT NULL
    GROUP BY game_url, player_name, champion
), games AS (
    SELECT game_url, count(*) FILTER (is_side) AS sides, count(*) FILTER (NOT is_side) AS line_count,
        min(seen_at) AS first_seen_at,
        (list(seen_at ORDER BY seen_at) FILTER (is_side))[2] AS second_side_at,
        (list(seen_at ORDER BY seen_at) FILTER (NOT is_side))[10] AS tenth_line_at
    FROM members
    GROUP BY game_url
)
SELECT game_url, sides, line_count, first_seen_at,
    CASE WHEN sides >= 2 AND line_count >= 10 THEN greatest(second_side_at, tenth_line_at) END AS completed_at
FROM games

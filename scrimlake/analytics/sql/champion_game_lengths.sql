-- uses: player_game_facts
SELECT champion, (duration_seconds // 300 * 5)::INTEGER AS from_minute, count(*) AS games,
    count(*) FILTER (game_result = 'WIN') AS wins, 100 * wins / games AS win_pct
FROM player_game_facts
WHERE game_result IS NOT NULL AND champion <> '' AND duration_seconds > 0
GROUP BY champion, from_minute

-- uses: player_game_facts
WITH scoped AS (
    SELECT unnest(['all', 'tournament']) AS scope_type, unnest(['', tournament_name]) AS scope_name, *
    FROM player_game_facts
    WHERE game_result IS NOT NULL AND champion <> ''
)
SELECT scope_type, scope_name, champion, count(*) AS games, count(*) FILTER (game_result = 'WIN') AS wins,
    100 * wins / games AS win_pct
FROM scoped
WHERE scope_name IS NOT NULL
GROUP BY scope_type, scope_name, champion

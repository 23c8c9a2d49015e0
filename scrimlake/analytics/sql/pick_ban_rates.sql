-- uses: stage_game_teams, match_games
WITH scoped AS (
    SELECT unnest(['all', 'tournament']) AS scope_type, unnest(['', tournament_name]) AS scope_name,
        game_url, picks, bans
    FROM stage_game_teams LEFT JOIN match_games USING (game_url)
), sizes AS (
    SELECT scope_type, scope_name, count(DISTINCT game_url) AS scope_games
    FROM scoped
    GROUP BY ALL
), counts AS (
    SELECT scope_type, scope_name, champion, count(DISTINCT game_url) FILTER (is_pick) AS picked,
        count(DISTINCT game_url) FILTER (NOT is_pick) AS banned, count(DISTINCT game_url) AS contested
    FROM (
        SELECT *, unnest(picks) AS champion, true AS is_pick FROM scoped
        UNION ALL SELECT *, unnest(bans), false FROM scoped
    )
    WHERE champion <> ''
    GROUP BY ALL
)
SELECT scope_type, scope_name, champion, scope_games, picked, banned, contested, 100 * picked / scope_games AS pick_pct,
    100 * banned / scope_games AS ban_pct, 100 * contested / scope_games AS presence_pct
FROM counts JOIN sizes USING (scope_type, scope_name)

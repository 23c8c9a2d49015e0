-- uses: stage_game_teams, match_games
WITH sides AS (
    SELECT game_url, patch, picks, game_result
    FROM stage_game_teams JOIN match_games USING (game_url)
    WHERE regexp_full_match(patch, '[0-9]+\.[0-9]+')
), patches AS (
    SELECT patch, count(DISTINCT game_url) AS games,
        lag(patch) OVER (ORDER BY string_split(patch, '.')::HUGEINT[], patch) AS prev_patch
    FROM sides
    GROUP BY patch
), rates AS (
    SELECT patch, champion, count(*) AS pick_count, 100 * count(*) / games AS pick_pct,
        100 * count(*) FILTER (game_result = 'WIN') / count(*) AS win_pct, prev_patch
    FROM (SELECT *, unnest(list_distinct(picks)) AS champion FROM sides) JOIN patches USING (patch)
    WHERE champion <> ''
    GROUP BY patch, champion, games, prev_patch
)
SELECT rates.*, CASE WHEN rates.prev_patch IS NOT NULL THEN coalesce(earlier.pick_pct, 0) END AS prev_pick_pct,
    earlier.win_pct AS prev_win_pct
FROM rates LEFT JOIN rates AS earlier ON earlier.patch = rates.prev_patch AND earlier.champion = rates.champion

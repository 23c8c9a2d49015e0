-- uses: stage_game_teams
WITH RECURSIVE picked AS (
    SELECT *
    FROM (SELECT game_url, team, game_result, unnest(list_distinct(picks)) AS champion FROM stage_game_teams)
    WHERE champion <> ''
), subsets AS (
    SELECT game_url, team, game_result, [champion] AS champions
    FROM picked
    UNION ALL
    SELECT game_url, team, game_result, list_append(champions, champion)
    FROM subsets JOIN picked USING (game_url, team, game_result)
    WHERE champion > champions[-1] AND len(champions) < 5
)
SELECT champions, len(champions)::INTEGER AS set_size, count(*) AS sides,
    count(*) FILTER (game_result = 'WIN') AS wins, 100 * wins / sides AS win_pct
FROM subsets
WHERE len(champions) > 1
GROUP BY champions
HAVING count(*) >= 3 AND 1000 * count(*) >= (SELECT count(DISTINCT (game_url, team)) FROM picked)

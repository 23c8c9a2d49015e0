-- uses: stage_game_teams
WITH decided AS (
    SELECT *
    FROM stage_game_teams
    WINDOW game AS (PARTITION BY game_url)
    QUALIFY count(*) OVER game = 2 AND count(*) FILTER (game_result = 'WIN') OVER game = 1
), amounts AS (
    SELECT game_result, unnest(['first_blood', 'first_tower', 'blue_side', 'dragons', 'barons']) AS objective,
        unnest([
            first_blood::INTEGER, first_tower::INTEGER, CASE team_side WHEN 'blue' THEN 1 WHEN 'red' THEN 0 END,
            dragons, barons
        ]) AS amount
    FROM decided
    UNION ALL
    SELECT game_result, 'dragon:' || dragon, count(*)::INTEGER
    FROM (SELECT *, unnest(dragon_types) AS dragon FROM decided)
    WHERE dragon <> ''
    GROUP BY game_url, team, game_result, dragon
)
SELECT objective, amount, count(*) AS sides, count(*) FILTER (game_result = 'WIN') AS wins,
    100 * wins / sides AS win_pct
FROM amounts
WHERE amount IS NOT NULL
GROUP BY objective, amount

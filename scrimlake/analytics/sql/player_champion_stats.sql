-- uses: player_game_facts
WITH pools AS (
    SELECT player_name, champion, count(*) AS games, count(*) FILTER (game_result = 'WIN') AS wins,
        100 * wins / games AS win_pct, (sum(kills) + sum(assists)) / coalesce(nullif(sum(deaths), 0), 1) AS kda
    FROM player_game_facts
    WHERE game_result IS NOT NULL AND champion <> ''
    GROUP BY player_name, champion
)
SELECT *, 100 * games / sum(games) OVER (PARTITION BY player_name) AS pool_pct,
    row_number() OVER (PARTITION BY player_name ORDER BY games DESC, wins DESC, champion)::INTEGER AS pool_rank
FROM pools

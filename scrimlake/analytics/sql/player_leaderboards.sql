-- uses: player_game_facts
WITH qualified AS (
    SELECT season, player_role, player_name, count(*) AS games,
        (sum(kills) + sum(assists)) / coalesce(nullif(sum(deaths), 0), 1) AS kda
    FROM player_game_facts
    WHERE season IS NOT NULL AND player_role IN ('Top', 'Jungle', 'Mid', 'ADC', 'Support')
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT season, player_role,
    row_number() OVER (PARTITION BY season, player_role ORDER BY kda DESC, games DESC, player_name)::INTEGER AS place,
    player_name, games, kda
FROM qualified
QUALIFY place <= 10

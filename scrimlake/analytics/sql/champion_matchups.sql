-- uses: player_game_facts
WITH duellists AS (
    SELECT *
    FROM player_game_facts
    WHERE game_result IS NOT NULL AND champion <> '' AND team_side IN ('blue', 'red')
        AND player_role IN ('Top', 'Jungle', 'Mid', 'ADC', 'Support')
    QUALIFY count(*) OVER (PARTITION BY game_url, player_role, team_side) = 1
)
SELECT player_role, own.champion, other.champion AS opponent, count(*) AS games,
    count(*) FILTER (own.game_result = 'WIN') AS wins, 100 * wins / games AS win_pct,
    avg(own.cs::BIGINT - other.cs) AS avg_cs_lead
FROM duellists AS own JOIN duellists AS other USING (game_url, player_role)
WHERE own.champion <> other.champion
GROUP BY player_role, own.champion, other.champion

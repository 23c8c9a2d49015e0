-- uses: player_game_facts
WITH scoped AS (
    SELECT *, unnest(['career', 'season', 'tournament']) AS scope_type,
        unnest(['', season, tournament_name]) AS scope_name
    FROM player_game_facts
), totals AS (
    SELECT player_name, scope_type, scope_name, count(*) AS games, sum(kills)::BIGINT AS kills,
        sum(deaths)::BIGINT AS deaths, sum(assists)::BIGINT AS assists
    FROM scoped
    WHERE scope_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, kills / games AS avg_kills, deaths / games AS avg_deaths, assists / games AS avg_assists,
    (kills + assists) / coalesce(nullif(deaths, 0), 1) AS kda
FROM totals

-- uses: tournaments_etl
SELECT *, lag(season) OVER seasons AS prev_season, lag(games) OVER seasons AS prev_games,
    lag(avg_seconds) OVER seasons AS prev_avg_seconds
FROM (
    SELECT region, season, count(*) AS tournament_count, coalesce(sum(number_of_games), 0)::BIGINT AS games,
        sum(duration_seconds::BIGINT * number_of_games) FILTER (duration_seconds > 0 AND number_of_games > 0)
            / sum(number_of_games) FILTER (duration_seconds > 0 AND number_of_games > 0) AS avg_seconds
    FROM tournaments_etl
    WHERE region IS NOT NULL AND @season(season) IS NOT NULL
    GROUP BY ALL
)
WINDOW seasons AS (PARTITION BY region ORDER BY @season(season), season)

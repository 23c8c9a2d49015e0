-- uses: stage_teams
SELECT team_name, region, split, season, lag(season) OVER seasons AS prev_season, winrate, kda, gpm,
    winrate - lag(winrate) OVER seasons AS winrate_change,
    kda - lag(kda) OVER seasons AS kda_change,
    gpm::BIGINT - lag(gpm) OVER seasons AS gpm_change
FROM stage_teams
WHERE @season(season) IS NOT NULL
WINDOW seasons AS (PARTITION BY team_name, region, split ORDER BY @season(season), season)

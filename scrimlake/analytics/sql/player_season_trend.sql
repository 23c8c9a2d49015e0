-- uses: stage_players
SELECT player_name, split, season, lag(season) OVER seasons AS prev_season, kda, gpm, winrate,
    kda - lag(kda) OVER seasons AS kda_change,
    gpm - lag(gpm) OVER seasons AS gpm_change,
    winrate - lag(winrate) OVER seasons AS winrate_change
FROM stage_players
WHERE @season(season) IS NOT NULL
WINDOW seasons AS (PARTITION BY player_name, split ORDER BY @season(season), season)

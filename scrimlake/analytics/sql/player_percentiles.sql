-- uses: stage_players
WITH figures AS (
    SELECT player_name, season, split,
        unnest(['kda', 'csm', 'gpm', 'kp', 'dpm', 'gd15', 'csd15', 'fb_pct']) AS subject,
        unnest([kda, csm, gpm, kp, dpm, gd15, csd15, fb_pct]) AS stat_value
    FROM stage_players
)
SELECT *, count(*) OVER (PARTITION BY season, split, subject) AS peers,
    100 * percent_rank() OVER (PARTITION BY season, split, subject ORDER BY stat_value) AS percentile_pct
FROM figures
WHERE stat_value IS NOT NULL

WITH cells AS (
    SELECT *,
        CASE
            WHEN figure = 'winrate' OR ends_with(figure, '_pct') THEN replace(cell, '%', '')
            WHEN figure = 'game_duration' THEN replace(cell, ':', '')
            ELSE cell
        END AS digits
    FROM raw_teams UNPIVOT INCLUDE NULLS (
        cell FOR figure IN (COLUMNS(* EXCLUDE (record_id, scraped_at, team_name, region, season, split)))
    )
), typed AS (
    SELECT *,
        CASE
            WHEN figure IN ('games', 'gpm', 'gdm', 'game_duration') THEN @integer(digits) ELSE @number(digits)
        END AS parsed
    FROM cells
), records AS (
    SELECT record_id, scraped_at, team_name, region, season, split,
        max(parsed) FILTER (figure = 'games')::INTEGER AS games,
        max(parsed) FILTER (figure = 'winrate') AS winrate,
        max(parsed) FILTER (figure = 'kda') AS kda,
        max(parsed) FILTER (figure = 'gpm')::INTEGER AS gpm,
        max(parsed) FILTER (figure = 'gdm')::INTEGER AS gdm,
        max(parsed) FILTER (figure = 'game_duration')::INTEGER AS game_duration,
        max(parsed) FILTER (figure = 'kills_per_game') AS kills_per_game,
        max(parsed) FILTER (figure = 'deaths_per_game') AS deaths_per_game,
        max(parsed) FILTER (figure = 'towers_killed') AS towers_killed,
        max(parsed) FILTER (figure = 'towers_lost') AS towers_lost,
        max(parsed) FILTER (figure = 'fb_pct') AS fb_pct,
        max(parsed) FILTER (figure = 'ft_pct') AS ft_pct,
        max(parsed) FILTER (figure = 'fos_pct') AS fos_pct,
        max(parsed) FILTER (figure = 'drags_per_game') AS drags_per_game,
        max(parsed) FILTER (figure = 'drag_pct') AS drag_pct,
        max(parsed) FILTER (figure = 'vg_per_game') AS vg_per_game,
        max(parsed) FILTER (figure = 'herald_pct') AS herald_pct,
        max(parsed) FILTER (figure = 'atak_pct') AS atak_pct,
        max(parsed) FILTER (figure = 'avg_drags15') AS avg_drags15,
        max(parsed) FILTER (figure = 'td_at15') AS td_at15,
        max(parsed) FILTER (figure = 'gd_at15') AS gd_at15,
        max(parsed) FILTER (figure = 'plates_per_game') AS plates_per_game,
        max(parsed) FILTER (figure = 'baron_per_game') AS baron_per_game,
        max(parsed) FILTER (figure = 'baron_pct') AS baron_pct,
        max(parsed) FILTER (figure = 'cspm') AS cspm,
        max(parsed) FILTER (figure = 'dpm') AS dpm,
        max(parsed) FILTER (figure = 'wpm') AS wpm,
        max(parsed) FILTER (figure = 'vision_wards_pm') AS vision_wards_pm,
        max(parsed) FILTER (figure = 'wards_cleared_pm') AS wards_cleared_pm
    FROM typed
    WHERE length(team_name) <= 255 AND length(region) <= 10 AND length(season) <= 10 AND length(split) <= 10
    GROUP BY ALL
    HAVING bool_and(cell IS NULL OR cell IN ('', '-') OR parsed IS NOT NULL)
)
SELECT * EXCLUDE (record_id, scraped_at)
FROM records
QUALIFY row_number() OVER (PARTITION BY team_name, region, season, split ORDER BY scraped_at DESC, record_id DESC) = 1

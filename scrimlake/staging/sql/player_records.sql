WITH payloads AS (
    SELECT DISTINCT record_id, scraped_at, try_cast(payload AS JSON) AS fields
    FROM raw_players
    WHERE json_type(try_cast(payload AS JSON)) = 'OBJECT'
), cells AS (
    SELECT record_id, scraped_at, figure,
        fields ->> 'name' AS name_text,
        fields ->> 'season' AS season_text,
        fields ->> 'split' AS split_text,
        fields ->> 'link' AS link_text,
        fields ->> 'country' AS country_text,
        json_type(fields, '$.' || figure) AS kind,
        CASE
            WHEN figure IN ('winrate', 'fb_pct', 'fb_victim_pct') THEN trim(fields ->> figure, ' %')
            WHEN figure = 'kp' THEN trim(fields ->> figure, '%')
            WHEN kind IS NULL THEN '0'
            ELSE fields ->> figure
        END AS stripped,
        CASE WHEN len(string_split(stripped, ':')) <= 2 THEN replace(stripped, ':', '') END AS digits
    FROM payloads, unnest([
        'games', 'winrate', 'kda', 'avg_kills', 'avg_deaths', 'avg_assists', 'csm', 'gpm', 'kp', 'dmg_pct', 'dpm',
        'vspm', 'wpm', 'wcpm', 'vwpm', 'gd15', 'csd15', 'xpd15', 'fb_pct', 'fb_victim_pct', 'penta_kills',
        'solo_kills'
    ]) AS figures(figure)
), typed AS (
    SELECT record_id, scraped_at, figure,
        @cell(name_text) AS player_name,
        @cell(season_text) AS season,
        @cell(split_text) AS split,
        @cell(link_text) AS link,
        @cell(country_text) AS country,
        @number(digits) AS decimal_value,
        CASE WHEN kind = 'DOUBLE' THEN try_cast(trunc(decimal_value) AS INTEGER) ELSE @integer(digits) END AS whole
    FROM cells
)
SELECT record_id, scraped_at, player_name, season, split, link, country,
    max(whole) FILTER (figure = 'games') AS games,
    max(decimal_value) FILTER (figure = 'winrate') AS winrate,
    max(decimal_value) FILTER (figure = 'kda') AS kda,
    max(decimal_value) FILTER (figure = 'avg_kills') AS avg_kills,
    max(decimal_value) FILTER (figure = 'avg_deaths') AS avg_deaths,
    max(decimal_value) FILTER (figure = 'avg_assists') AS avg_assists,
    max(decimal_value) FILTER (figure = 'csm') AS csm,
    max(decimal_value) FILTER (figure = 'gpm') AS gpm,
    max(decimal_value) FILTER (figure = 'kp') AS kp,
    max(decimal_value) FILTER (figure = 'dmg_pct') AS dmg_pct,
    max(decimal_value) FILTER (figure = 'dpm') AS dpm,
    max(decimal_value) FILTER (figure = 'vspm') AS vspm,
    max(decimal_value) FILTER (figure = 'wpm') AS wpm,
    max(decimal_value) FILTER (figure = 'wcpm') AS wcpm,
    max(decimal_value) FILTER (figure = 'vwpm') AS vwpm,
    max(decimal_value) FILTER (figure = 'gd15') AS gd15,
    max(decimal_value) FILTER (figure = 'csd15') AS csd15,
    max(decimal_value) FILTER (figure = 'xpd15') AS xpd15,
    max(decimal_value) FILTER (figure = 'fb_pct') AS fb_pct,
    max(decimal_value) FILTER (figure = 'fb_victim_pct') AS fb_victim_pct,
    max(whole) FILTER (figure = 'penta_kills') AS penta_kills,
    max(whole) FILTER (figure = 'solo_kills') AS solo_kills
FROM typed
WHERE length(player_name) <= 255 AND length(season) <= 10 AND length(split) <= 10
    AND coalesce(length(country), 0) <= 100
GROUP BY ALL

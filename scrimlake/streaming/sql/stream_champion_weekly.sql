WITH sightings AS (
    SELECT DISTINCT date_trunc('week', make_timestamp(epoch_us(scraped_at)))::DATE AS week_start, champion, game_url
    FROM raw_game_players
    WHERE champion <> ''
), weeks AS (
    SELECT week_start, champion, count(*) AS games
    FROM sightings
    GROUP BY ALL
)
SELECT weeks.*, count(DISTINCT game_url) AS games_4w
FROM weeks JOIN sightings
    ON sightings.champion = weeks.champion AND sightings.week_start BETWEEN weeks.week_start - 21 AND weeks.week_start
GROUP BY ALL

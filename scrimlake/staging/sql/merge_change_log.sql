WITH replayed AS (
    SELECT make_timestamp(epoch_us(scraped_at))::DATE AS crawl_date,
        [kills, deaths, assists, cs] AS figures,
        lag([kills, deaths, assists, cs])
            OVER (PARTITION BY game_url, player_name, champion ORDER BY scraped_at, record_id) AS earlier,
        player_name IS NULL OR champion IS NULL AS is_rejected
    FROM (SELECT DISTINCT * FROM raw_game_players)
), days AS (
    SELECT crawl_date,
        count(*) FILTER (NOT is_rejected AND earlier IS NULL) AS inserted,
        count(*) FILTER (NOT is_rejected AND earlier <> figures) AS updated,
        count(*) FILTER (NOT is_rejected AND earlier = figures) AS unchanged,
        count(*) FILTER (is_rejected) AS rejected
    FROM replayed
    GROUP BY crawl_date
)
SELECT *, sum(inserted) OVER (ORDER BY crawl_date)::BIGINT AS table_rows
FROM days

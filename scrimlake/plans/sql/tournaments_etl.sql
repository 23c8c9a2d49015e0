WITH documents AS (
    SELECT doc_id, scraped_at, try_cast(body AS JSON) AS document
    FROM tournament_docs
    WHERE json_type(try_cast(body AS JSON)) = 'OBJECT'
), seasons AS (
    SELECT doc_id, scraped_at, season.key AS season_key, season.value AS listings, season.id AS season_place
    FROM documents, json_each(document) AS season
    QUALIFY bool_and(season.type = 'ARRAY') OVER (PARTITION BY doc_id)
), listings AS (
    SELECT doc_id, scraped_at, season_key, season_place, listing.id AS place,
        listing.value ->> 'trname' AS trname,
        listing.value ->> 'region' AS region_text,
        listing.value ->> 'firstgame' AS firstgame,
        listing.value ->> 'lastgame' AS lastgame,
        listing.value ->> 'avgtime' AS avgtime,
        CASE WHEN json_exists(listing.value, '$.nbgames') THEN listing.value ->> 'nbgames' ELSE '0' END AS nbgames
    FROM seasons, json_each(listings) AS listing
    QUALIFY bool_and(listing.type = 'OBJECT') OVER (PARTITION BY doc_id)
), records AS (
    SELECT row_number() OVER (ORDER BY scraped_at, doc_id, season_place, place) AS seq,
        @cell(trname) AS tournament_name,
        @cell(region_text) AS region,
        @cell(season_key) AS season,
        @date(firstgame) AS first_game,
        @date(lastgame) AS last_game,
        @integer(nbgames) AS games,
        @integer(avgtime) AS seconds
    FROM listings
)
SELECT tournament_name,
    first(region ORDER BY seq) AS region,
    first(first_game ORDER BY seq) AS first_game,
    last(last_game ORDER BY seq) AS last_game,
    last(games ORDER BY seq) AS number_of_games,
    last(
        try_cast(printf('%d%02d', floor(seconds / 60)::BIGINT, (seconds % 60 + 60) % 60) AS INTEGER) ORDER BY seq
    ) AS game_duration,
    last(seconds ORDER BY seq) AS duration_seconds,
    first(season ORDER BY seq) AS season
FROM records
WHERE length(tournament_name) <= 255 AND coalesce(length(region), 0) <= 10 AND coalesce(length(season), 0) <= 10
GROUP BY tournament_name

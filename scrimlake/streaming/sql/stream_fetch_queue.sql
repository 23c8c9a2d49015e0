-- uses: match_url_lists
SELECT DISTINCT game_url, try_cast(regexp_extract(game_url, '/game/stats/([0-9]+)/', 1) AS BIGINT) AS site_game_id
FROM (SELECT unnest(urls) AS game_url FROM match_url_lists)
WHERE game_url <> ''

WITH lists AS (
    SELECT DISTINCT record_id, game_urls AS stored, try_cast(game_urls AS JSON) AS parsed
    FROM raw_matches
), items AS (
    SELECT *,
        flatten([
            CASE WHEN json_type(item) = 'ARRAY' THEN json_extract(item, '$[*]') ELSE [item] END
            FOR item IN json_extract(parsed, '$[*]')
        ]) AS items
    FROM lists
)
SELECT record_id,
    CASE
        WHEN stored IS NULL THEN []
        WHEN json_type(parsed) = 'ARRAY' THEN [item ->> '$' FOR item IN items IF json_type(item) = 'VARCHAR']
        WHEN json_type(parsed) = 'VARCHAR' THEN [parsed ->> '$']
        ELSE [stored]
    END AS urls
FROM items

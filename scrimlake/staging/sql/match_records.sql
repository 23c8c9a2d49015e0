-- uses: match_url_lists
WITH pieces AS (
    SELECT DISTINCT *, split_part(score, '-', 1) AS piece1, split_part(score, '-', 2) AS piece2
    FROM raw_matches
), scored AS (
    SELECT *,
        @date(match_date) AS match_day,
        CASE WHEN @trim(piece1) = '' THEN 0 ELSE @integer(piece1) END AS score1,
        CASE WHEN @trim(piece2) = '' THEN 0 ELSE @integer(piece2) END AS score2
    FROM pieces
)
SELECT record_id, scraped_at,
    row_number() OVER (PARTITION BY match_name, tournament, match_day ORDER BY scraped_at, record_id) AS seq,
    match_name, tournament AS tournament_name, match_day AS match_date, match_url, team1, team2, winner, loser, score,
    CASE WHEN score1 IS NULL OR score2 IS NULL THEN 0 ELSE score1 END AS team1_score,
    CASE WHEN score1 IS NULL OR score2 IS NULL THEN 0 ELSE score2 END AS team2_score,
    match_type, patch, bo, urls AS game_urls
FROM scored JOIN match_url_lists USING (record_id)
WHERE match_name IS NOT NULL AND match_day IS NOT NULL

-- uses: stage_matches
WITH claimed AS (
    SELECT unnest(game_urls) AS game_url, generate_subscripts(game_urls, 1)::INTEGER AS game_number,
        match_name, tournament_name, match_date, patch
    FROM stage_matches
)
SELECT *, count(*) OVER (PARTITION BY game_url) AS claims
FROM claimed
QUALIFY row_number() OVER (PARTITION BY game_url ORDER BY game_number, match_date, tournament_name, match_name) = 1

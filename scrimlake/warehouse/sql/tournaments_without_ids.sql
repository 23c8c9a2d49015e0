-- uses: tournaments_etl, stage_matches
WITH patches AS (
    SELECT tournament_name, patch
    FROM stage_matches
    WHERE patch <> ''
    GROUP BY tournament_name, patch
    QUALIFY row_number() OVER (PARTITION BY tournament_name ORDER BY count(*) DESC, patch) = 1
)
SELECT tournament_name, region, first_game AS start_date, last_game AS end_date, patch, number_of_games, season
FROM tournaments_etl LEFT JOIN patches USING (tournament_name)
WHERE region IS NOT NULL AND first_game IS NOT NULL AND last_game IS NOT NULL

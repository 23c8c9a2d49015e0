-- uses: stage_matches, stage_game_teams
WITH listed AS (
    SELECT match_name, tournament_name, match_date, unnest(game_urls) AS game_url
    FROM stage_matches
), counted AS (
    SELECT match_name, tournament_name, match_date, team1_score, team2_score,
        count(DISTINCT game_url) AS listed_games,
        count(DISTINCT game_url) FILTER (team IS NOT NULL) AS staged_games,
        count(DISTINCT game_url) FILTER (team = team1 AND game_result = 'WIN') AS team1_wins,
        count(DISTINCT game_url) FILTER (team = team2 AND game_result = 'WIN') AS team2_wins
    FROM stage_matches
    LEFT JOIN listed USING (match_name, tournament_name, match_date)
    LEFT JOIN stage_game_teams USING (game_url)
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN listed_games = 0 THEN 'no_games'
        WHEN staged_games < listed_games THEN 'incomplete'
        WHEN team1_wins = team1_score AND team2_wins = team2_score THEN 'agrees'
        ELSE 'differs'
    END AS verdict
FROM counted

-- uses: stage_matches
WITH decided AS (
    SELECT *
    FROM stage_matches
    WHERE team1 <> '' AND team2 <> '' AND team1 <> team2 AND winner IN (team1, team2)
)
SELECT match_name, tournament_name, match_date, winner,
    team1 AS team, team2 AS opponent, team1_score AS own_score, team2_score AS opponent_score
FROM decided
UNION ALL
SELECT match_name, tournament_name, match_date, winner, team2, team1, team2_score, team1_score
FROM decided

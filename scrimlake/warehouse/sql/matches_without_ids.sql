-- uses: stage_matches, tournaments_without_ids, teams_without_ids
SELECT match_name, tournament_name, match_date, team1, team2, winner, bo AS best_of
FROM stage_matches
WHERE bo IS NOT NULL
    AND tournament_name IN (SELECT tournament_name FROM tournaments_without_ids)
    AND team1 IN (SELECT team_name FROM teams_without_ids)
    AND team2 IN (SELECT team_name FROM teams_without_ids)
    AND (winner IS NULL OR winner IN (SELECT team_name FROM teams_without_ids))

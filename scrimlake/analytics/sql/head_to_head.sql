-- uses: match_results
SELECT team AS team_a, opponent AS team_b, count(*) AS match_count, count(*) FILTER (winner = team) AS wins_a,
    count(*) FILTER (winner = opponent) AS wins_b, sum(own_score)::BIGINT AS games_a,
    sum(opponent_score)::BIGINT AS games_b, min(match_date) AS first_date, max(match_date) AS last_date,
    last(winner ORDER BY match_date, tournament_name, match_name) AS last_winner
FROM match_results
WHERE team < opponent
GROUP BY team, opponent

-- uses: match_results
SELECT *, rank() OVER (PARTITION BY tournament_name ORDER BY wins DESC, game_diff DESC)::INTEGER AS place
FROM (
    SELECT tournament_name, team, count(*) FILTER (winner = team) AS wins, count(*) FILTER (winner <> team) AS losses,
        (sum(own_score) - sum(opponent_score))::BIGINT AS game_diff
    FROM match_results
    GROUP BY ALL
)

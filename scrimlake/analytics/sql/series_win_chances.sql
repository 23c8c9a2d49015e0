-- uses: stage_matches, match_results, stage_game_teams
WITH winners AS (
    SELECT game_url, any_value(team) AS game_winner
    FROM stage_game_teams
    WHERE game_result = 'WIN'
    GROUP BY game_url
    HAVING count(*) = 1
), listed AS (
    SELECT match_results.*, bo, unnest(game_urls) AS game_url, generate_subscripts(game_urls, 1) AS game_number
    FROM match_results JOIN stage_matches USING (match_name, tournament_name, match_date)
    WHERE bo >= 3
), scores AS (
    SELECT bo AS best_of, winner = team AS won,
        (count_if(game_winner = team) OVER so_far - (game_winner = team)::INTEGER)::INTEGER AS own_games,
        (game_number - 1 - own_games)::INTEGER AS opponent_games
    FROM listed LEFT JOIN winners USING (game_url)
    WINDOW series AS (PARTITION BY match_name, tournament_name, match_date, team),
        so_far AS (PARTITION BY match_name, tournament_name, match_date, team ORDER BY game_number)
    QUALIFY bool_and(coalesce(game_winner IN (team, opponent), false)) OVER series
        AND 2 * count_if(game_winner = winner) OVER series - 1 = bo
        AND count(*) OVER series <= bo
        AND arg_max(game_winner, game_number) OVER series = winner
)
SELECT best_of, own_games, opponent_games, count(*) AS series, count(*) FILTER (won) AS wins,
    100 * wins / series AS win_pct
FROM scores
GROUP BY best_of, own_games, opponent_games

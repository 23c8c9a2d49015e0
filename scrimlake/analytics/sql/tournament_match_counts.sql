-- uses: tournaments_etl, match_games, stage_game_teams
SELECT *, CASE WHEN announced_games > 0 THEN 100 * staged_games / announced_games END AS coverage_pct
FROM (
    SELECT tournament_name, number_of_games AS announced_games,
        (SELECT count(*) FROM stage_matches WHERE tournament_name = own.tournament_name) AS match_count,
        (SELECT count(*) FROM match_games WHERE tournament_name = own.tournament_name) AS listed_games,
        (
            SELECT count(*)
            FROM match_games SEMI JOIN stage_game_teams USING (game_url)
            WHERE tournament_name = own.tournament_name
        ) AS staged_games
    FROM tournaments_etl AS own
)

-- uses: stage_matches, stage_game_teams, stage_game_players
WITH spellings AS (
    SELECT kind, name, count(*) AS mentions
    FROM (
        SELECT 'tournament' AS kind, tournament_name AS name FROM stage_matches
        UNION ALL SELECT 'team', unnest([team1, team2]) FROM stage_matches
        UNION ALL SELECT 'team', team FROM stage_game_teams
        UNION ALL SELECT 'player', player_name FROM stage_game_players
        UNION ALL SELECT 'champion', champion FROM stage_game_players
    )
    WHERE name <> ''
    GROUP BY kind, name
)
SELECT kind, name, mentions, first_value(name) OVER alike AS usual_name,
    first_value(mentions) OVER alike AS usual_mentions
FROM spellings
WINDOW alike AS (PARTITION BY kind, lower(@trim(name)) ORDER BY mentions DESC, name)
QUALIFY name <> usual_name

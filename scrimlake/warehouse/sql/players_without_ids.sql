-- uses: stage_players, player_game_facts, teams_without_ids
WITH players AS (
    SELECT player_name,
        first(country ORDER BY country IS NULL, @season(season) DESC NULLS LAST, country) AS player_nationality
    FROM stage_players
    GROUP BY player_name
), roles AS (
    SELECT player_name, player_role
    FROM player_game_facts
    WHERE player_role IN ('Top', 'Jungle', 'Mid', 'ADC', 'Support')
    GROUP BY player_name, player_role
    QUALIFY row_number() OVER (PARTITION BY player_name ORDER BY count(*) DESC, player_role) = 1
), teams AS (
    SELECT player_name, first(team ORDER BY match_date DESC, team) AS team_name
    FROM player_game_facts
    WHERE match_date IS NOT NULL AND team IN (SELECT team_name FROM teams_without_ids)
    GROUP BY player_name
)
SELECT *
FROM players LEFT JOIN roles USING (player_name) LEFT JOIN teams USING (player_name)

-- uses: player_game_facts
WITH numbered AS (
    SELECT player_name, team, match_date, row_number() OVER (PARTITION BY player_name ORDER BY match_date, team) AS seq
    FROM player_game_facts
    WHERE team IS NOT NULL AND match_date IS NOT NULL
), stints AS (
    SELECT player_name, team, min(seq) AS first_seq, min(match_date) AS first_date, max(match_date) AS last_date,
        count(*) AS games
    FROM (SELECT *, seq - row_number() OVER (PARTITION BY player_name, team ORDER BY seq) AS island FROM numbered)
    GROUP BY player_name, team, island
)
SELECT player_name, row_number() OVER career AS stint_no, team, first_date, last_date, games,
    lead(team) OVER career AS next_team
FROM stints
WINDOW career AS (PARTITION BY player_name ORDER BY first_seq)

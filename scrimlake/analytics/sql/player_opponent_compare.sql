-- uses: player_game_facts, stage_players
WITH alone AS (
    SELECT game_url, season, player_role, team_side, player_name
    FROM player_game_facts
    WHERE season IS NOT NULL AND player_role IN ('Top', 'Jungle', 'Mid', 'ADC', 'Support')
    QUALIFY count(*) OVER (PARTITION BY game_url, player_role, team_side) = 1
), pairs AS (
    SELECT season, least(blue.player_name, red.player_name) AS player_a,
        greatest(blue.player_name, red.player_name) AS player_b, count(DISTINCT game_url) AS meetings
    FROM alone AS blue JOIN alone AS red USING (game_url, season, player_role)
    WHERE blue.team_side = 'blue' AND red.team_side = 'red' AND blue.player_name <> red.player_name
    GROUP BY ALL
), figures AS (
    SELECT player_name, season, split, subject, figure
    FROM stage_players UNPIVOT INCLUDE NULLS (figure FOR subject IN (kda, csm, gpm, kp, dpm, gd15, csd15, fb_pct))
)
SELECT pairs.season, a.split, player_a, player_b, a.subject, meetings, a.figure AS value_a, b.figure AS value_b,
    CASE WHEN value_a > value_b THEN player_a WHEN value_b > value_a THEN player_b END AS leader
FROM pairs
JOIN figures AS a ON a.player_name = player_a AND a.season = pairs.season
JOIN figures AS b ON b.player_name = player_b AND b.season = pairs.season
    AND b.split = a.split AND b.subject = a.subject

-- uses: stage_matches, tournaments_etl, stage_teams
WITH pairs AS (
    SELECT DISTINCT season, least(team1, team2) AS team_a, greatest(team1, team2) AS team_b
    FROM stage_matches JOIN tournaments_etl USING (tournament_name)
    WHERE team1 <> '' AND team2 <> '' AND team1 <> team2
), profiles AS (
    SELECT team_name, season,
        unnest(['winrate', 'kda', 'gpm', 'gdm', 'dpm', 'gd_at15', 'fb_pct', 'ft_pct']) AS subject,
        unnest([winrate, kda, gpm, gdm, dpm, gd_at15, fb_pct, ft_pct]) AS figure
    FROM (
        SELECT * FROM stage_teams WHERE split = 'All' QUALIFY region = min(region) OVER (PARTITION BY team_name, season)
    )
)
SELECT pairs.*, a.subject, a.figure AS value_a, b.figure AS value_b,
    CASE WHEN a.figure > b.figure THEN team_a WHEN b.figure > a.figure THEN team_b END AS leader
FROM pairs
JOIN profiles AS a ON a.team_name = team_a AND a.season = pairs.season
JOIN profiles AS b ON b.team_name = team_b AND b.season = pairs.season AND b.subject = a.subject

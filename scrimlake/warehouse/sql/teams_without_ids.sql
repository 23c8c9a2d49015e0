-- uses: stage_teams
SELECT team_name, first(region ORDER BY @season(season) DESC NULLS LAST, region) AS region
FROM stage_teams
WHERE team_name NOT IN ('', '-') AND region NOT IN ('', '-')
GROUP BY team_name

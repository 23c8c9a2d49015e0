-- uses: stage_game_teams, match_games, tournaments_etl
WITH sides AS (
    SELECT game_url, team, team_side, game_result, picks, bans, season
    FROM stage_game_teams
    JOIN match_games USING (game_url)
    JOIN tournaments_etl USING (tournament_name)
    WHERE season IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY game_url) = 2 AND team_side IN ('blue', 'red')
), drafts AS (
    SELECT own.*, other.bans AS bans_against, unnest(list_distinct(own.picks || own.bans || other.bans)) AS champion
    FROM sides AS own JOIN sides AS other ON own.game_url = other.game_url AND own.team_side <> other.team_side
)
SELECT team, season, champion,
    count(*) FILTER (list_contains(picks, champion)) AS picked,
    count(*) FILTER (list_contains(picks, champion) AND game_result = 'WIN') AS wins,
    count(*) FILTER (list_contains(bans, champion)) AS banned,
    count(*) FILTER (list_contains(bans_against, champion)) AS banned_against,
    100 * wins / nullif(picked, 0) AS win_pct
FROM drafts
WHERE champion <> ''
GROUP BY team, season, champion

WITH verdicts AS (
    SELECT 'raw_game_players' AS table_name, record_id,
        unnest(['player_null', 'player_length', 'champion_null', 'role_null', 'role_domain']) AS rule_name,
        unnest([
            player_name IS NULL, length(player_name) > 255, champion IS NULL, player_role IS NULL,
            player_role NOT IN ('Top', 'Jungle', 'Mid', 'ADC', 'Support')
        ]) AS is_broken
    FROM raw_game_players
    UNION
    SELECT 'raw_game_teams', record_id, unnest(['team_null', 'ban_range']), unnest([team IS NULL, len(bans) > 5])
    FROM raw_game_teams
    UNION
    SELECT 'raw_matches', record_id, unnest(['date_valid', 'bo_null', 'bo_range']),
        unnest([@date(match_date) IS NULL, bo IS NULL, bo < 1])
    FROM raw_matches
    UNION
    SELECT 'raw_teams', record_id, unnest(['region_null', 'region_length', 'team_length']),
        unnest([region IS NULL, length(region) > 10, length(team_name) > 255])
    FROM raw_teams
)
SELECT table_name, rule_name, count(*) AS checked, count(*) FILTER (is_broken) AS violations
FROM verdicts
GROUP BY ALL

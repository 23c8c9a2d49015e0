-- uses: player_records
WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY player_name, season, split ORDER BY scraped_at, record_id) AS seq,
        count(*) OVER (PARTITION BY player_name, season, split) AS records
    FROM player_records
)
SELECT player_name, season, split,
    oldest.link, oldest.country, newest.games, newest.winrate, newest.kda, newest.avg_kills, newest.avg_deaths,
    newest.avg_assists, oldest.csm, newest.gpm, newest.kp, newest.dmg_pct, newest.dpm, oldest.vspm, oldest.wpm,
    oldest.wcpm, oldest.vwpm, oldest.gd15, oldest.csd15, oldest.xpd15, oldest.fb_pct, oldest.fb_victim_pct,
    oldest.penta_kills, oldest.solo_kills
FROM ranked AS oldest JOIN ranked AS newest USING (player_name, season, split)
WHERE oldest.seq = 1 AND newest.seq = newest.records

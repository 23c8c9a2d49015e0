-- uses: match_records
SELECT * EXCLUDE (record_id, scraped_at, seq)
FROM match_records
WHERE seq = 1

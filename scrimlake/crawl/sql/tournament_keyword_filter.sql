-- uses: tournaments_etl
SELECT tournament_name, upper(regexp_extract(tournament_name, '^[^\s\x{0b}\x{85}\p{Z}]+')) AS keyword, region
FROM tournaments_etl
WHERE season = 'S15' AND keyword IN ('VKL', 'ZPX', 'QEL', 'WNX')

WITH gaps AS (
    SELECT kind, fetched_at, coalesce(http_status, 0) <> 200 OR coalesce(html, '') = '' AS has_failed,
        epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY kind ORDER BY fetched_at) AS pause
    FROM site_pages
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60 * 1000000) OVER (PARTITION BY kind ORDER BY fetched_at) AS run
    FROM gaps
)
SELECT kind, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS fetches,
    count(*) FILTER (has_failed) AS failures, 100 * failures / fetches AS failure_pct
FROM numbered
GROUP BY kind, run

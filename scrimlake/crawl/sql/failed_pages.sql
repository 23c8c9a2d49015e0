WITH fetched AS (
    SELECT url, kind, fetched_at, page_id,
        CASE
            WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status <> 200 THEN 'http_' || http_status
            WHEN coalesce(html, '') = '' THEN 'empty'
        END AS reason
    FROM site_pages
)
SELECT url,
    last(kind ORDER BY fetched_at, page_id) FILTER (reason IS NOT NULL) AS kind,
    count(*) AS fetches,
    count(reason) AS failures,
    last(reason ORDER BY fetched_at, page_id) FILTER (reason IS NOT NULL) AS last_reason,
    max(fetched_at) FILTER (reason IS NOT NULL) AS last_failed_at,
    last(reason IS NULL ORDER BY fetched_at, page_id) AS recovered
FROM fetched
GROUP BY url
HAVING count(reason) > 0

WITH fetches AS (
    SELECT kind, strlen(html) AS bytes,
        row_number() OVER (PARTITION BY kind, url ORDER BY fetched_at, page_id) > 1 AS is_refetch,
        row_number() OVER (PARTITION BY kind, url, html ORDER BY fetched_at, page_id) > 1 AS is_repeat
    FROM site_pages
    WHERE http_status = 200 AND html <> ''
)
SELECT kind, count(*) FILTER (NOT is_refetch) AS urls, count(*) FILTER (is_refetch) AS refetches,
    count(*) FILTER (is_refetch AND NOT is_repeat) AS new_versions,
    coalesce(sum(bytes) FILTER (is_repeat), 0)::BIGINT AS repeated_bytes,
    100 * new_versions / nullif(refetches, 0) AS yield_pct
FROM fetches
GROUP BY kind

-- uses: leak_links
WITH dated AS (
    SELECT *, year(min(start_date) OVER (PARTITION BY sourceid, rel_type, src, dst)) AS began
    FROM leak_links
    WHERE rel_type IS NOT NULL AND coalesce(end_date, start_date) >= start_date
)
SELECT sourceid, rel_type, y::INT AS report_year, count(DISTINCT (src, dst)) AS active_links,
       count(DISTINCT (src, dst)) FILTER (began = y) AS new_links
FROM dated
JOIN range(1990, 2025) years(y) ON y BETWEEN year(start_date) AND coalesce(year(end_date), y)
GROUP BY ALL

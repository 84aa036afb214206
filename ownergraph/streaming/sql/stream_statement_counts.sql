SELECT make_timestamp(epoch_us(stated_at))::DATE AS stated_day, count(*) AS statements,
       count(*) FILTER (share_pct = 0) AS ended,
       count(*) FILTER (loaded_at > stated_at + INTERVAL 720 HOURS) AS late
FROM ownership_relationships
GROUP BY ALL

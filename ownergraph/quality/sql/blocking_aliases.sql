-- Without faulty aliases, a record is placed exactly if a pass that it reaches has a sound candidate.
-- uses: address_candidates
WITH judged AS (
    SELECT *, CASE WHEN (city_id IN (SELECT city_id FROM cities)) IS NOT TRUE THEN 'unlisted city'
                   WHEN (country_code IN (SELECT country_code FROM countries)) IS NOT TRUE
                   THEN 'unlisted country' END AS fault
    FROM address_candidates
    WHERE match_pass = 1 OR dataset <> 'ownership' OR id NOT IN (SELECT node_id FROM leak_addresses)
),
first_winners AS (
    SELECT *, bool_or(fault IS NULL) OVER record AS has_sound_candidate,
           bool_or(fault IS NULL AND place = 1) OVER record AS placed
    FROM judged
    WINDOW record AS (PARTITION BY dataset, id)
    QUALIFY place = 1 AND match_pass = min(match_pass) OVER record
)
SELECT alt_city_name, city_id, country_code, fault, count(*) AS records,
       count(*) FILTER (has_sound_candidate AND NOT placed) AS recoverable
FROM first_winners WHERE fault IS NOT NULL
GROUP BY ALL

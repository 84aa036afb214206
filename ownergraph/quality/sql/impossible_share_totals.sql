-- uses: holdings
SELECT company::VARCHAR AS company_id, count(*) AS holders,
       count(*) FILTER (share_pct < 0 OR share_pct > 100) AS out_of_range,
       sum(if(share_pct BETWEEN 0 AND 100, share_pct, 0)::DECIMAL(9, 6))::DOUBLE AS total_pct
FROM holdings
GROUP BY company
HAVING out_of_range > 0 OR total_pct > 100

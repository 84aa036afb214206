-- uses: holdings
SELECT company::VARCHAR AS company_id, holder::VARCHAR AS holder_id, share_pct,
       make_timestamp(epoch_us(stated_at)) AS stated_at
FROM holdings

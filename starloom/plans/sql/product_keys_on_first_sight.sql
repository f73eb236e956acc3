-- Product keys issued on first sight, in snapshot order then id text order.
WITH firsts AS (SELECT id, min(snapshot_ts) AS first_seen FROM product_feed WHERE id IS NOT NULL GROUP BY id)
SELECT id AS product_id, row_number() OVER (ORDER BY first_seen, id) AS product_sk, first_seen
FROM firsts

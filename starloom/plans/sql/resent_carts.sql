-- Carts sent in two or more snapshots, and whether their products text changed.
WITH rows AS (SELECT DISTINCT * FROM cart_feed WHERE id IS NOT NULL)
SELECT id AS cart_id, count(DISTINCT snapshot_ts) AS snapshots,
       min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       count(DISTINCT coalesce(products, chr(0) || 'null')) > 1 AS body_changed
FROM rows GROUP BY id
HAVING count(DISTINCT snapshot_ts) >= 2

-- Products whose last snapshot precedes the feed's last snapshot.
SELECT id, max(snapshot_ts) AS last_seen, count(DISTINCT snapshot_ts) AS snapshots
FROM product_feed WHERE id IS NOT NULL
GROUP BY id
HAVING max(snapshot_ts) < (SELECT max(snapshot_ts) FROM product_feed)

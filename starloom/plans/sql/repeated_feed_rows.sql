-- Rows sent two or more times within one snapshot, per feed (all columns compared).
SELECT 'product' AS feed, snapshot_ts, CAST(id AS VARCHAR) AS record_id, copies
FROM (SELECT *, count(*) AS copies FROM product_feed GROUP BY ALL) WHERE copies > 1
UNION ALL
SELECT 'user', snapshot_ts, CAST(id AS VARCHAR), copies
FROM (SELECT *, count(*) AS copies FROM user_feed GROUP BY ALL) WHERE copies > 1
UNION ALL
SELECT 'cart', snapshot_ts, CAST(id AS VARCHAR), copies
FROM (SELECT *, count(*) AS copies FROM cart_feed GROUP BY ALL) WHERE copies > 1

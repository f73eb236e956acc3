-- Price periods: runs of consecutive observations of a product with the same price.
WITH obs AS (SELECT id, snapshot_ts, min(price) AS price FROM product_feed WHERE id IS NOT NULL GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN lag(snapshot_ts) OVER w IS NULL
                   OR lag(price) OVER w IS DISTINCT FROM price THEN 1 ELSE 0 END AS starts
  FROM obs WINDOW w AS (PARTITION BY id ORDER BY snapshot_ts)),
periods AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY snapshot_ts
                                        ROWS UNBOUNDED PRECEDING) AS period FROM marked)
SELECT id, first(price) AS price, min(snapshot_ts) AS valid_from, max(snapshot_ts) AS last_seen
FROM periods GROUP BY id, period

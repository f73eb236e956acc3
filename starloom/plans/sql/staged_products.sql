-- Distinct product records with an id, rating flattened.
SELECT snapshot_ts, id, title, price, description, category, image,
       rating.rate AS rating_rate, rating.count AS rating_count
FROM (SELECT DISTINCT * FROM product_feed WHERE id IS NOT NULL)

-- Insert-only categories: each match key becomes a member at its first
-- snapshot, named by that snapshot's smallest space-trimmed spelling.
WITH staged AS (SELECT DISTINCT * FROM product_feed WHERE id IS NOT NULL AND category IS NOT NULL),
spellings AS (
  SELECT snapshot_ts, trim(category, ' ') AS spelling, trim(lower(category), ' ') AS norm FROM staged),
firsts AS (SELECT norm, min(snapshot_ts) AS created_at FROM spellings GROUP BY norm),
members AS (
  SELECT f.norm, f.created_at, min(s.spelling) AS category_name
  FROM firsts f JOIN spellings s ON s.norm = f.norm AND s.snapshot_ts = f.created_at
  GROUP BY f.norm, f.created_at)
SELECT row_number() OVER (ORDER BY created_at, category_name) AS category_sk, category_name, created_at
FROM members

-- One row per element of each category list body that is a JSON array.
SELECT snapshot_ts, e AS category_name
FROM (SELECT snapshot_ts, unnest(CAST(body AS JSON)::VARCHAR[]) AS e
      FROM category_feed
      WHERE body IS NOT NULL AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY')

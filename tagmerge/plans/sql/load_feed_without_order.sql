-- The device table after upserting a feed without an order column: each feed key takes
-- the greatest of its rows' tag sets and, by itself, the greatest of their os codes.
WITH f AS (
  SELECT CASE WHEN strpos(did, '-') > 0 THEN upper(did) ELSE did END AS did,
         string_split(tags, ',') AS tag,
         CAST(CASE WHEN (os & 4294967295) > 2147483647 THEN (os & 4294967295) - 4294967296
                   ELSE os & 4294967295 END AS INTEGER) AS os
  FROM tag_feed
  WHERE did IS NOT NULL AND did <> ''
),
p AS (
  SELECT did, max(CASE WHEN len(list_distinct(tag)) > 0 THEN list_sort(list_distinct(tag)) END) AS tag, max(os) AS os
  FROM f
  GROUP BY did
)
SELECT did, tag, os FROM p
UNION ALL
SELECT did, tag, os FROM device_tags WHERE did NOT IN (SELECT did FROM p)

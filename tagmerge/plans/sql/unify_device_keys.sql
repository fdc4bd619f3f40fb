-- Table and feed under lookup keys: all tags of a device, and the os of its newest feed row or else the greatest stored one.
WITH f AS (
  SELECT CASE WHEN strpos(did, '-') > 0 THEN upper(lower(did)) ELSE lower(did) END AS did, string_split(tags, ',') AS tag, seq,
         CAST(CASE WHEN (os & 4294967295) > 2147483647 THEN (os & 4294967295) - 4294967296 ELSE os & 4294967295 END AS INTEGER) AS os
  FROM tag_feed WHERE did IS NOT NULL AND did <> ''
),
d AS (SELECT CASE WHEN strpos(did, '-') > 0 THEN upper(lower(did)) ELSE lower(did) END AS did, tag, os FROM device_tags),
newest AS (SELECT did, max(os) AS os FROM f JOIN (SELECT did, max(seq) AS seq FROM f GROUP BY did) USING (did, seq) GROUP BY did),
ids AS (SELECT did, max(os) AS stored_os FROM (SELECT did, os FROM d UNION ALL SELECT did, NULL FROM f) GROUP BY did),
tags AS (
  SELECT did, list_sort(list(DISTINCT t)) AS tag
  FROM (SELECT did, unnest(tag) AS t FROM d UNION ALL SELECT did, unnest(tag) FROM f) WHERE t IS NOT NULL GROUP BY did
)
SELECT ids.did, tags.tag, CASE WHEN newest.did IS NULL THEN stored_os ELSE newest.os END AS os
FROM ids LEFT JOIN tags USING (did) LEFT JOIN newest ON ids.did = newest.did

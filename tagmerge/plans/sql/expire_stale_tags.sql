-- The device table with the feed appended, without tags last delivered over 14 days before the feed's newest row.
WITH f AS (
  SELECT CASE WHEN strpos(did, '-') > 0 THEN upper(did) ELSE did END AS did, tags, seq, ts,
         CAST(CASE WHEN (os & 4294967295) > 2147483647 THEN (os & 4294967295) - 4294967296 ELSE os & 4294967295 END AS INTEGER) AS os
  FROM tag_feed WHERE did <> ''
),
newest AS (SELECT did, max(os) AS os FROM f JOIN (SELECT did, max(seq) AS seq FROM f GROUP BY did) USING (did, seq) GROUP BY did),
t AS (SELECT did, tag, max(ts) AS ts FROM (SELECT did, ts, unnest(string_split(tags, ',')) AS tag FROM f) GROUP BY did, tag),
every AS (SELECT did, unnest(tag) AS tag FROM device_tags UNION SELECT did, tag FROM t),
kept AS (
  SELECT every.did, list_sort(list(every.tag)) AS tag FROM every LEFT JOIN t ON every.did = t.did AND every.tag = t.tag
  WHERE t.ts IS NULL OR t.ts >= (SELECT max(ts) FROM tag_feed) - INTERVAL 336 HOURS GROUP BY every.did
),
ids AS (SELECT did FROM device_tags UNION SELECT did FROM f)
SELECT ids.did, kept.tag, CASE WHEN newest.did IS NULL THEN d.os ELSE newest.os END AS os
FROM ids LEFT JOIN kept ON ids.did = kept.did LEFT JOIN newest ON ids.did = newest.did LEFT JOIN device_tags d ON ids.did = d.did

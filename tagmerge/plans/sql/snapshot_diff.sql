-- Keys an upsert of the feed adds or changes, with tags added and removed.
WITH f AS (
  SELECT CASE WHEN strpos(did, '-') > 0 THEN upper(did) ELSE did END AS did,
         string_split(tags, ',') AS tag,
         CAST(CASE WHEN (os & 4294967295) > 2147483647 THEN (os & 4294967295) - 4294967296
                   ELSE os & 4294967295 END AS INTEGER) AS os,
         seq
  FROM tag_feed WHERE did IS NOT NULL AND did <> ''
),
r AS (
  SELECT did, seq, os,
         CASE WHEN len(list_distinct(tag)) > 0 THEN list_sort(list_distinct(tag)) END AS tag
  FROM f
),
m AS (SELECT did, max(seq) AS ms FROM r GROUP BY did),
a AS (
  SELECT r.did, max(r.tag) AS tag, max(r.os) AS os
  FROM r JOIN m ON r.did = m.did AND r.seq = m.ms GROUP BY r.did
),
j AS (
  SELECT a.did, b.did IS NULL AS is_new, a.tag AS tag_after, b.tag AS tag_before,
         a.os AS os_after, b.os AS os_before
  FROM a LEFT JOIN device_tags b ON a.did = b.did
),
added AS (
  SELECT did, list_sort(list(t)) AS added FROM (
    SELECT did, unnest(tag_after) AS t FROM j
    EXCEPT SELECT did, unnest(tag_before) AS t FROM j) x GROUP BY did
),
removed AS (
  SELECT did, list_sort(list(t)) AS removed FROM (
    SELECT did, unnest(tag_before) AS t FROM j
    EXCEPT SELECT did, unnest(tag_after) AS t FROM j) x GROUP BY did
)
SELECT j.did, CASE WHEN is_new THEN 'new' ELSE 'changed' END AS status,
       added.added, removed.removed, j.os_before, j.os_after
FROM j LEFT JOIN added ON j.did = added.did LEFT JOIN removed ON j.did = removed.did
WHERE is_new OR tag_after IS DISTINCT FROM tag_before OR os_after IS DISTINCT FROM os_before

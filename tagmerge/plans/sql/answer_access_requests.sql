-- Everything stored or kept on each device that the late feed names.
WITH asked AS (SELECT DISTINCT CASE WHEN strpos(did, '-') > 0 THEN upper(lower(did)) ELSE lower(did) END AS did FROM tag_feed_delta WHERE did IS NOT NULL AND did <> ''),
d AS (SELECT CASE WHEN strpos(did, '-') > 0 THEN upper(lower(did)) ELSE lower(did) END AS key, tag FROM device_tags),
f AS (SELECT CASE WHEN strpos(did, '-') > 0 THEN upper(lower(did)) ELSE lower(did) END AS key, string_split(tags, ',') AS tag, src, ts FROM tag_feed),
stored AS (SELECT key, count(*) AS n FROM d GROUP BY key),
fed AS (SELECT key, count(*) AS n, list_sort(list(DISTINCT src)) AS sources, min(ts) AS first_ts, max(ts) AS last_ts FROM f GROUP BY key),
dt AS (SELECT key, list_sort(list(DISTINCT t)) AS tags FROM (SELECT key, unnest(tag) AS t FROM d) WHERE t IS NOT NULL GROUP BY key),
ft AS (SELECT key, list_sort(list(DISTINCT t)) AS tags FROM (SELECT key, unnest(tag) AS t FROM f) WHERE t IS NOT NULL GROUP BY key)
SELECT asked.did, coalesce(stored.n, 0) AS n_stored, dt.tags AS stored_tags, coalesce(fed.n, 0) AS n_feed_rows, ft.tags AS feed_tags,
       sources, first_ts, last_ts
FROM asked LEFT JOIN stored ON did = stored.key LEFT JOIN dt ON did = dt.key LEFT JOIN fed ON did = fed.key LEFT JOIN ft ON did = ft.key

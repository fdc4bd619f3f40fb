-- Devices and device tags of each upstream channel, and those that no other channel delivers.
WITH f AS (SELECT src, did, tags, seq, ts FROM (
    SELECT src, CASE WHEN strpos(did, '-') > 0 THEN upper(did) ELSE did END AS did, tags, seq, ts FROM tag_feed WHERE did <> '')),
d AS (SELECT did, list(DISTINCT src) AS srcs FROM f GROUP BY did),
t AS (SELECT did, tag, list(DISTINCT src) AS srcs FROM (SELECT did, src, unnest(string_split(tags, ',')) AS tag FROM f) GROUP BY did, tag),
dn AS (SELECT src, count(*) AS n, count(*) FILTER (sole) AS s FROM (SELECT unnest(srcs) AS src, len(srcs) = 1 AS sole FROM d) GROUP BY src),
tn AS (SELECT src, count(*) AS n, count(*) FILTER (sole) AS s FROM (SELECT unnest(srcs) AS src, len(srcs) = 1 AS sole FROM t) GROUP BY src)
SELECT a.src, coalesce(dn.n, 0) AS n_devices, coalesce(dn.s, 0) AS n_sole_devices,
       coalesce(tn.n, 0) AS n_device_tags, coalesce(tn.s, 0) AS n_sole_device_tags
FROM (SELECT DISTINCT src FROM tag_feed) a LEFT JOIN dn ON a.src = dn.src LEFT JOIN tn ON a.src = tn.src

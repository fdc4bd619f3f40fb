-- Devices that hold both, either or only one of two tags, for all tags that occur together.
WITH held AS (SELECT did, unnest(list_distinct(tag)) AS tag FROM device_tags),
n AS (SELECT tag, count(*) AS n FROM held GROUP BY tag),
pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both FROM held a JOIN held b ON a.did = b.did AND a.tag < b.tag GROUP BY ALL)
SELECT tag_a, tag_b, n_both, a.n + b.n - n_both AS n_either, a.n - n_both AS n_only_a, b.n - n_both AS n_only_b
FROM pairs JOIN n a ON tag_a = a.tag JOIN n b ON tag_b = b.tag

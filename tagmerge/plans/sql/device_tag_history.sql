-- Longest unbroken periods in which a device had one tag set; the greatest seq of each ts counts.
WITH f AS (SELECT did, ts, seq, list_sort(list_distinct(string_split(tags, ','))) AS tag FROM (SELECT src, did, tags, seq, ts FROM (
    SELECT src, CASE WHEN strpos(did, '-') > 0 THEN upper(did) ELSE did END AS did, tags, seq, ts FROM tag_feed WHERE did <> '')) WHERE ts IS NOT NULL),
m AS (SELECT did, ts, max(seq) AS seq FROM f GROUP BY did, ts),
s AS (SELECT did, ts, max(tag) AS tag FROM f JOIN m USING (did, ts, seq) GROUP BY did, ts),
b AS (SELECT *, lag(tag) OVER w AS before, row_number() OVER w AS n FROM s WINDOW w AS (PARTITION BY did ORDER BY ts))
SELECT did, tag, ts AS valid_from, lead(ts) OVER (PARTITION BY did ORDER BY ts) AS valid_to
FROM b WHERE n = 1 OR tag IS DISTINCT FROM before

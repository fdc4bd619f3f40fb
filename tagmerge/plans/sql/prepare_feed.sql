-- Feed rows in the loader's shape.
SELECT CASE WHEN strpos(did, '-') > 0 THEN upper(did) ELSE did END AS did,
       string_split(tags, ',') AS tag, os, seq
FROM tag_feed

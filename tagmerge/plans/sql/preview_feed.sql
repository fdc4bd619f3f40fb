-- The first 20 prepared feed rows by did (NULL last), seq, os (NULL last).
SELECT CASE WHEN strpos(did, '-') > 0 THEN upper(did) ELSE did END AS did,
       string_split(tags, ',') AS tag, os, seq
FROM tag_feed
ORDER BY 1 ASC NULLS LAST, seq, os ASC NULLS LAST
LIMIT 20

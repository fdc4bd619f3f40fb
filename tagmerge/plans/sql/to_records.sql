-- Typed feed records with os cut to its low 32 bits.
WITH f AS (
  SELECT CASE WHEN strpos(did, '-') > 0 THEN upper(did) ELSE did END AS did,
         string_split(tags, ',') AS tag,
         CAST(CASE WHEN (os & 4294967295) > 2147483647 THEN (os & 4294967295) - 4294967296
                   ELSE os & 4294967295 END AS INTEGER) AS os,
         seq
  FROM tag_feed
)
SELECT did, os, tag, seq FROM f

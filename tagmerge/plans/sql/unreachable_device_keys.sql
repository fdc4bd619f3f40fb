-- Stored ids no lookup line can produce.
SELECT did, reason, tag FROM (
  SELECT did, tag,
         CASE WHEN length(did) <= 3 THEN 'short'
              WHEN (CASE WHEN strpos(lower(did), '-') > 0 THEN upper(lower(did)) ELSE lower(did) END) <> did
              THEN 'case' END AS reason
  FROM device_tags) t
WHERE reason IS NOT NULL

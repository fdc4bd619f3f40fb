-- Each distinct feed id with its stored key.
SELECT DISTINCT did, CASE WHEN strpos(did, '-') > 0 THEN upper(did) ELSE did END AS did_norm
FROM tag_feed WHERE did IS NOT NULL

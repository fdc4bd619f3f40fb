-- Feed rows a load rejects or alters, with the reason.
SELECT seq, did, tags, os, reason FROM (
  SELECT seq, did, tags, os,
         CASE WHEN did IS NULL THEN 'null_did'
              WHEN did = '' THEN 'empty_did'
              WHEN os < -2147483648 OR os > 2147483647 THEN 'os_wrapped' END AS reason
  FROM tag_feed) t
WHERE reason IS NOT NULL

-- Rows, rejected rows and distinct keys per UTC day of ts and upstream channel.
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, src,
       count(*) AS n_rows,
       count(*) FILTER (WHERE did IS NULL OR did = '') AS n_rejected,
       count(DISTINCT CASE WHEN did <> '' THEN CASE WHEN strpos(did, '-') > 0 THEN upper(did) ELSE did END END) AS n_keys
FROM tag_feed
GROUP BY 1, 2

-- One row per song id: each column from the records with the greatest ts (NULL least),
-- its greatest value among them; tags as a sorted set.
WITH r AS (
  SELECT id, ts, title, album, artist, data,
         CASE WHEN len(list_distinct(tags)) > 0 THEN list_sort(list_distinct(tags)) END AS tags
  FROM song_rows
),
m AS (SELECT id, max(ts) AS mt FROM r GROUP BY id)
SELECT r.id, max(r.title) AS title, max(r.album) AS album, max(r.artist) AS artist,
       max(r.tags) AS tags, max(r.data) AS data
FROM r JOIN m ON r.id = m.id AND r.ts IS NOT DISTINCT FROM m.mt
GROUP BY r.id

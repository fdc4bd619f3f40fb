-- Playlist entries with title, album and artist of their song's latest record.
WITH e AS (
  SELECT id, title, album, artist, max(song_id) AS song_id FROM playlist_rows
  WHERE id IS NOT NULL AND title IS NOT NULL AND album IS NOT NULL AND artist IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, coalesce(ts, TIMESTAMP '0001-01-01') AS t FROM song_rows),
s AS (
  SELECT id, max(title) AS title, max(album) AS album, max(artist) AS artist
  FROM r JOIN (SELECT id, max(t) AS t FROM r GROUP BY id) USING (id, t) GROUP BY id
)
SELECT e.id, coalesce(s.title, e.title) AS title, coalesce(s.album, e.album) AS album, coalesce(s.artist, e.artist) AS artist, max(song_id) AS song_id
FROM e LEFT JOIN s ON e.song_id = s.id GROUP BY ALL

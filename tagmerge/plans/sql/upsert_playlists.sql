-- One row per complete four-column key with its greatest song_id.
SELECT id, title, album, artist, max(song_id) AS song_id
FROM playlist_rows
WHERE id IS NOT NULL AND title IS NOT NULL AND album IS NOT NULL AND artist IS NOT NULL
GROUP BY id, title, album, artist

-- Every tag a song was ever given, as one sorted set per song id.
WITH ids AS (SELECT DISTINCT id FROM song_rows),
pairs AS (SELECT DISTINCT id, unnest(tags) AS t FROM song_rows),
s AS (SELECT id, list_sort(list(t)) AS tags FROM pairs WHERE t IS NOT NULL GROUP BY id)
SELECT ids.id, s.tags FROM ids LEFT JOIN s ON ids.id = s.id

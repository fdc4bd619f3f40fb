-- Each feed row's tags as a sorted set of distinct elements.
SELECT seq, tags,
       CASE WHEN len(list_distinct(string_split(tags, ','))) > 0
            THEN list_sort(list_distinct(string_split(tags, ','))) END AS tag
FROM tag_feed

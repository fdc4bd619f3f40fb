-- Each feed row's tags split on every comma.
SELECT seq, tags, string_split(tags, ',') AS tag FROM tag_feed

-- Every row of the Parquet tag feed as stored; ts as a UTC timestamp.
SELECT did, tags, os, seq, timezone('UTC', ts) AS ts, src FROM tag_feed

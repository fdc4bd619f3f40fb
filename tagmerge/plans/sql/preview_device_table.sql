-- The three stored rows with the smallest ids.
SELECT did, tag, os FROM device_tags ORDER BY did LIMIT 3

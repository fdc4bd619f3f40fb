-- Tags per stored set.
SELECT did, CAST(coalesce(len(tag), 0) AS INTEGER) AS n_tags FROM device_tags

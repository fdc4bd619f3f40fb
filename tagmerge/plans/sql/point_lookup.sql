-- The stored row of the all-zero id.
SELECT did, tag FROM device_tags WHERE did = '00000000-0000-0000-0000-000000000000'

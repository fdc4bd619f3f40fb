-- Stored devices with os 0.
SELECT did, tag, os FROM device_tags WHERE os = 0

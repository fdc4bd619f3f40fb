-- Stored devices per tag.
SELECT t AS tag, count(*) AS n_devices FROM (SELECT unnest(tag) AS t FROM device_tags) u GROUP BY t

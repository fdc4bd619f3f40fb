-- One summary row of the device table.
SELECT (SELECT count(*) FROM device_tags) AS n_rows,
       (SELECT coalesce(sum(coalesce(len(tag), 0)), 0) FROM device_tags)::BIGINT AS n_tags,
       (SELECT count(*) FROM device_tags WHERE tag IS NULL) AS n_null_sets,
       (SELECT count(*) FROM device_tags WHERE os IS NULL) AS n_null_os,
       (SELECT count(DISTINCT t) FROM (SELECT unnest(tag) AS t FROM device_tags) u) AS n_distinct_tags

-- Share of each list's stored devices that hold a tag, against the share of all stored devices.
WITH keys AS (
  SELECT DISTINCT list_name, CASE WHEN strpos(line, '-') > 0 THEN upper(lower(line)) ELSE lower(line) END AS did
  FROM lookup_lines WHERE length(line) > 3
),
listed AS (SELECT list_name, did, tag FROM keys JOIN device_tags USING (did)),
held AS (SELECT list_name, tag, count(*) AS n_devices FROM (SELECT list_name, unnest(list_distinct(tag)) AS tag FROM listed) GROUP BY ALL),
everywhere AS (SELECT tag, count(*) AS n FROM (SELECT unnest(list_distinct(tag)) AS tag FROM device_tags) GROUP BY tag),
sizes AS (SELECT list_name, count(*) AS size FROM listed GROUP BY list_name)
SELECT list_name, tag, n_devices, n_devices / size AS list_share, n / total AS table_share, (n_devices / size) / (n / total) AS lift
FROM held JOIN everywhere USING (tag) JOIN sizes USING (list_name), (SELECT count(*) AS total FROM device_tags)

-- The device table after appending the JSON-lines feed: stored tags plus those of all
-- valid lines; os from the key's last valid line.
WITH j AS (
  SELECT source_file, line_no, line,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS obj
  FROM feed_json_lines
  WHERE NOT regexp_matches(line, '^\s*$')
),
v AS (
  SELECT source_file, line_no, line,
         CASE WHEN obj IS NULL THEN 'not_object'
              WHEN json_type(obj, '$.did') IS DISTINCT FROM 'VARCHAR'
                   OR json_extract_string(obj, '$.did') = '' THEN 'bad_did'
              WHEN json_type(obj, '$.tags') IS NOT NULL
                   AND json_type(obj, '$.tags') NOT IN ('VARCHAR', 'NULL') THEN 'bad_tags'
              WHEN json_type(obj, '$.os') IS NOT NULL
                   AND (json_type(obj, '$.os') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
                        OR (json_type(obj, '$.os') = 'UBIGINT'
                            AND TRY_CAST(json_extract(obj, '$.os') AS BIGINT) IS NULL)) THEN 'bad_os'
         END AS reason,
         json_extract_string(obj, '$.did') AS did,
         json_extract_string(obj, '$.tags') AS tags,
         TRY_CAST(json_extract(obj, '$.os') AS BIGINT) AS os
  FROM j
),
f AS (
  SELECT CASE WHEN strpos(did, '-') > 0 THEN upper(did) ELSE did END AS did,
         string_split(tags, ',') AS tag,
         CAST(CASE WHEN (os & 4294967295) > 2147483647 THEN (os & 4294967295) - 4294967296
                   ELSE os & 4294967295 END AS INTEGER) AS os,
         row_number() OVER (PARTITION BY CASE WHEN strpos(did, '-') > 0 THEN upper(did) ELSE did END
                            ORDER BY source_file DESC, line_no DESC) AS rn
  FROM v WHERE reason IS NULL
),
o AS (SELECT did, os FROM f WHERE rn = 1),
pairs AS (
  SELECT did, unnest(tag) AS t FROM f
  UNION
  SELECT did, unnest(tag) AS t FROM device_tags WHERE did IN (SELECT did FROM o)
),
s AS (SELECT did, list_sort(list(t)) AS tag FROM pairs WHERE t IS NOT NULL GROUP BY did)
SELECT o.did, s.tag, o.os FROM o LEFT JOIN s ON o.did = s.did
UNION ALL
SELECT did, tag, os FROM device_tags WHERE did NOT IN (SELECT did FROM o)

-- Non-blank JSON lines that cannot be loaded, with the first reason that applies.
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
)
SELECT source_file, line_no, line, reason FROM v WHERE reason IS NOT NULL

-- Per id list: lines, kept, found, missed, missed only by case, and tags found.
WITH k AS (
  SELECT list_name, line_no, line,
         CASE WHEN strpos(lower(line), '-') > 0 THEN upper(lower(line)) ELSE lower(line) END AS did
  FROM lookup_lines
),
low AS (SELECT DISTINCT lower(did) AS ld FROM device_tags),
kept AS (
  SELECT k.list_name, t.did IS NOT NULL AS found, coalesce(len(t.tag), 0) AS n_tags,
         lower(k.did) IN (SELECT ld FROM low) AS case_hit
  FROM k LEFT JOIN device_tags t ON k.did = t.did
  WHERE length(k.line) > 3
),
per AS (
  SELECT list_name, count(*) AS n_kept, count(*) FILTER (WHERE found) AS n_found,
         count(*) FILTER (WHERE NOT found AND case_hit) AS n_case_missed,
         sum(CASE WHEN found THEN n_tags ELSE 0 END) AS n_tags
  FROM kept GROUP BY list_name
),
n AS (SELECT list_name, count(*) AS n_lines FROM lookup_lines GROUP BY list_name)
SELECT n.list_name, n.n_lines, coalesce(p.n_kept, 0) AS n_kept, coalesce(p.n_found, 0) AS n_found,
       coalesce(p.n_kept, 0) - coalesce(p.n_found, 0) AS n_missed,
       coalesce(p.n_case_missed, 0) AS n_case_missed, coalesce(p.n_tags, 0)::BIGINT AS n_tags
FROM n LEFT JOIN per p ON n.list_name = p.list_name

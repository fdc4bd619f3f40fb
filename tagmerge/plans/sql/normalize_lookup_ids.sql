-- Every id-list line with its lookup key.
WITH k AS (
  SELECT list_name, line_no, line,
         CASE WHEN strpos(lower(line), '-') > 0 THEN upper(lower(line)) ELSE lower(line) END AS did
  FROM lookup_lines
)
SELECT list_name, line_no, line, did FROM k

-- Lines and kept lines per id list.
SELECT list_name, count(*) AS n_lines, count(*) FILTER (WHERE length(line) > 3) AS n_kept
FROM lookup_lines GROUP BY list_name

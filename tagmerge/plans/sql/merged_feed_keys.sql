-- Stored keys reached from two or more id spellings.
WITH s AS (
  SELECT CASE WHEN strpos(did, '-') > 0 THEN upper(did) ELSE did END AS key, did, count(*) AS n
  FROM tag_feed WHERE did IS NOT NULL AND did <> '' GROUP BY 1, 2
)
SELECT key AS did, count(*) AS n_spellings, list_sort(list(did)) AS spellings, sum(n)::BIGINT AS n_rows
FROM s GROUP BY key HAVING count(*) >= 2

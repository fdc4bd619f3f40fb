-- For each id list, the 1,000 best-scoring devices by the weights of their tags.
WITH keys AS (
  SELECT DISTINCT list_name, CASE WHEN strpos(line, '-') > 0 THEN upper(lower(line)) ELSE lower(line) END AS did
  FROM lookup_lines WHERE length(line) > 3
),
held AS (SELECT DISTINCT did, unnest(tag) AS tag FROM device_tags),
own AS (SELECT list_name, did FROM keys SEMI JOIN device_tags USING (did)),
sizes AS (SELECT list_name, count(*) AS l FROM own GROUP BY list_name),
b AS (SELECT tag, count(*) AS b FROM held GROUP BY tag),
a AS (SELECT list_name, tag, count(*) AS a FROM own JOIN held USING (did) GROUP BY list_name, tag),
weights AS (
  SELECT sizes.list_name, b.tag, coalesce(a, 0) * (SELECT count(*) FROM device_tags) - b * l AS weight
  FROM sizes CROSS JOIN b LEFT JOIN a ON a.list_name = sizes.list_name AND a.tag = b.tag
),
scores AS (SELECT list_name, did, CAST(sum(weight) AS BIGINT) AS score FROM held JOIN weights USING (tag) GROUP BY list_name, did),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY list_name ORDER BY score DESC, did) AS INTEGER) AS rank
  FROM scores ANTI JOIN own USING (list_name, did) WHERE score > 0
)
SELECT list_name, rank, did, score FROM ranked WHERE rank <= 1000

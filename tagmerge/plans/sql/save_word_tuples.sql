-- One row per non-NULL word with its greatest count.
SELECT _1 AS word, max(_2) AS cnt FROM word_tuples WHERE _1 IS NOT NULL GROUP BY _1

from pyspark.sql import functions as F

from tagmerge.llm.joins import join_facts, join_large_facts


def _rows(spark):
    """Key 1 holds two thirds of the rows; some keys are null or have no fact."""
    key = F.when(F.col("id") % 3 > 0, 1).when(F.col("id") % 7 == 0, None).otherwise(F.col("id") % 40)
    return spark.range(3000).select(key.alias("key"), F.col("id").alias("row"))


def _expected(rows, facts):
    return sorted(tuple(r) for r in rows.join(facts, "key").select("key", "row", "fact").collect())


def test_joins_give_the_rows_of_an_ordinary_join(spark, scratch):
    rows = _rows(spark)
    facts = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("row").alias("fact")).where("key IS NULL OR key <> 6")
    expected = _expected(rows, facts)
    assert len(expected) > 2000
    for common in (1, 2, 1000):
        found = join_facts(rows, facts, ["key"], "n", f"{scratch}/{common}", common).select("key", "row", "fact").collect()
        assert sorted(tuple(r) for r in found) == expected
    for task_rows in (1, 50, 5000):
        found = join_large_facts(rows, facts.select("key", "fact"), rows, "key", "row", task_rows, common=3).select("key", "row", "fact").collect()
        assert sorted(tuple(r) for r in found) == expected
    assert join_facts(rows.limit(0), facts.limit(0), ["key"], "n", f"{scratch}/empty").count() == 0


def test_rows_of_a_common_key_are_dealt_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = _rows(spark)
        joined = join_large_facts(rows, rows.select("key").distinct(), rows, "key", "row", task_rows=50)
        assert joined.where("key = 1").groupBy(F.spark_partition_id()).count().count() > 4
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

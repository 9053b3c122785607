"""Joins in which one key holds a large share of the rows; all rows are made up."""

from collections import Counter

from pyspark.sql import functions as F

from reelhouse.operators.joins import join_common


def test_rows_of_a_common_key_stay_spread(spark):
    name = F.when(F.col("id") % 3 == 0, "everywhere").when(F.col("id") % 1000 == 1, None).otherwise(
        F.concat(F.lit("n"), (F.col("id") % 997).cast("string")))
    links = spark.range(0, 30_000, 1, 8).select("id", name.alias("name"))
    facts = links.where("id % 5 <> 1").select("name").distinct().withColumn("place", F.length("name"))
    got = join_common(links, facts, "name", common_keys=3)
    want = links.join(facts, "name").select(got.columns)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    held = got.where("name = 'everywhere'").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert held <= 10_000 / 8 + 1


def test_an_empty_side_joins_with_nothing(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    facts = rows.select("name", F.lit(1).alias("place"))
    assert join_common(rows, facts.limit(0), "name").count() == 0
    assert join_common(rows.limit(0), facts, "name").count() == 0

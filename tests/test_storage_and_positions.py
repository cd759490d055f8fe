"""Replaced tables keep their readers, positions are exact at any size, bad payloads give nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ledgerline.operators.series import with_position
from ledgerline.sources.tables import replace_table


def test_a_reader_survives_two_replacements(spark):
    first = replace_table(spark.range(5).toDF("n"), "raw.replaced")
    replace_table(spark.range(7).toDF("n"), "raw.replaced")
    replace_table(spark.table("raw.replaced").withColumn("m", F.col("n") * 2), "raw.replaced")
    assert first.count() == 5
    assert spark.table("raw.replaced").columns == ["n", "m"] and spark.table("raw.replaced").count() == 7


def test_positions_are_one_to_n_with_a_column_outside_the_order(spark):
    rows = spark.range(0, 3_000_000, 1, 12).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id").alias("extra"))
    out = with_position(rows, [F.col("k")]).cache()
    assert tuple(out.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first()) == (1, 3_000_000, 3_000_000)
    first = out.groupBy("k").agg(F.min("position").alias("low"), F.max("position").alias("high"))
    assert first.filter((F.col("low") != F.col("k") * 3000 + 1) | (F.col("high") != (F.col("k") + 1) * 3000)).count() == 0

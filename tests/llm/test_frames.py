"""Joins with sides too large to be sent to every executor."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.llm import frames


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_filtered_join_shuffles_only_rows_that_may_match(spark, monkeypatch, capsys, how):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    key = F.when(F.col("id") % 50 > 0, F.col("id"))
    large = spark.range(5000).select(key.alias("key"), F.concat(F.lit("text "), "id").alias("text"))
    side = spark.range(0, 9000, 7).select(F.when(F.col("id") > 0, F.col("id")).alias("key"))
    found, plain = frames.join_filtered(large, side, ["key"], how), large.join(side, "key", how)
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))
    found.explain()
    assert "getbit" in capsys.readouterr().out.lower()

"""Persistent tables: a change that stops midway loses nothing, and the latest scrape always wins."""

import os

import pytest
from pyspark.sql import functions as F

from courtcast.plans import labels, linear_models
from courtcast.sources import current_tables
from courtcast.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_stopped_change_loses_nothing(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/table"
    first = spark.createDataFrame([(1, 10, "a"), (1, 11, "b"), (2, 12, "c")], "part int, id long, v string")
    later = spark.createDataFrame([(1, 10, "new"), (3, 13, "d")], first.schema)
    assert current_tables.read_current(spark, path) is None
    current_tables.replace_partitions(first, path, ["part"])
    write = type(first.write).parquet

    def stopped(writer, target, *args, **kwargs):
        if target.endswith("/changes"):
            raise KeyboardInterrupt
        write(writer, target, *args, **kwargs)

    monkeypatch.setattr(type(first.write), "parquet", stopped)
    with pytest.raises(KeyboardInterrupt):
        current_tables.replace_partitions(later, path, ["part"])
    monkeypatch.undo()
    columns = first.columns
    assert rows(current_tables.read_current(spark, path).select(*columns)) == rows(first)
    current_tables.replace_partitions(later, path, ["part"], spark.createDataFrame([(1,), (2,), (3,)], "part int"))
    assert rows(current_tables.read_current(spark, path).select(*columns)) == rows(later)


def test_older_scrapes_never_win(spark, odd, scratch_dir):
    halves = {}
    for name, condition in (("early", "scraped_at < '2024-01-01'"), ("late", "scraped_at >= '2024-01-01'")):
        halves[name] = f"{scratch_dir}/{name}"
        for table in ("team_seasons", "player_seasons"):
            read_table(spark, odd, table).where(condition).write.parquet(f"{halves[name]}/{table}.parquet")
        read_table(spark, odd, "team_aliases").write.parquet(f"{halves[name]}/team_aliases.parquet")
    teams, players = os.path.join(scratch_dir, "teams"), os.path.join(scratch_dir, "players")
    for half in ("late", "early", "late"):
        labels.merge_current_lines(spark, halves[half], teams, players)
    for path, whole in ((teams, labels.current_team_lines(spark, odd)), (players, labels.current_player_lines(spark, odd))):
        found = current_tables.read_current(spark, path).select(*whole.columns)
        assert found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty()


def test_a_new_forecast_replaces_only_its_season(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/forecast"
    wanted = linear_models.in_season_tier_forecast(spark, sf001)
    old = wanted.limit(3).withColumn("season", F.lit(2025))
    current_tables.replace_partitions(old, path, ["season"])
    for _ in range(2):
        linear_models.write_in_season_forecast(spark, sf001, path)
    counts = {r["season"]: r["count"] for r in current_tables.read_current(spark, path).groupBy("season").count().collect()}
    assert counts == {2025: 3, 2026: wanted.count()}


def test_files_do_not_grow_with_the_number_of_partitions(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    many = spark.range(400).select(F.col("id").alias("part"), F.lit("old").alias("v"))
    some = spark.range(50).select(F.col("id").alias("part"), F.lit("new").alias("v"))
    for change in (many.repartition(4), some):
        current_tables.replace_partitions(change, path, ["part"])
    files = [name for _, _, names in os.walk(f"{path}/rows") for name in names if name.endswith(".parquet")]
    assert len(files) < 40
    wanted = some.unionByName(many.where("part >= 50"))
    assert rows(current_tables.read_current(spark, path).select("part", "v")) == rows(wanted)
    touched = spark.createDataFrame([(7,), (70,)], "part long")
    assert rows(current_tables.read_current(spark, path, touched).select("part", "v")) == [(7, "new"), (70, "old")]

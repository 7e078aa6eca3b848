"""Streaming upserts: pieces in shuffled order, with a repeated piece and a restart, equal the batch jobs."""

import glob
import os
import shutil

import pandas as pd
from pyspark.sql import functions as F

from courtcast.plans import labels
from courtcast.sources.current_tables import read_current
from courtcast.sources.tables import read_table
from courtcast.streaming import in_season, live_tables


def _split(spark, folder, table, out_dir, pieces=4):
    """Write the table as several files holding a random split of its rows; return the file paths."""
    df = read_table(spark, folder, table).withColumn("__r", F.rand(5))
    df.repartitionByRange(pieces, "__r").drop("__r").write.parquet(out_dir)
    return sorted(glob.glob(os.path.join(out_dir, "*.parquet")))


def _same(got: pd.DataFrame, want: pd.DataFrame, keys):
    assert list(got.columns) == list(want.columns)
    got = got.sort_values(keys).reset_index(drop=True)
    want = want.sort_values(keys).reset_index(drop=True)
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_player_upsert_equals_current_lines(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    files = _split(spark, odd, "player_seasons", src)
    state, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    aliases = read_table(spark, odd, "team_aliases")
    live_tables.upsert_player_lines(spark, src, aliases, state, ckpt, max_files=1)
    # A restart after a repeated delivery of one piece changes nothing.
    shutil.copy(files[1], os.path.join(src, "repeat.parquet"))
    live_tables.upsert_player_lines(spark, src, aliases, state, ckpt, max_files=1)
    got = read_current(spark, state).select(*live_tables.PLAYER_LIVE_COLUMNS).toPandas()
    want = labels.current_player_lines(spark, odd).select(*live_tables.PLAYER_LIVE_COLUMNS).toPandas()
    _same(got, want, ["league_id", "season", "player_id", "team"])


def test_stage_labels_equal_current_labels(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    _split(spark, odd, "postseason_results", src, pieces=3)
    base = scratch_dir
    live_tables.upsert_stage_labels(spark, src, read_table(spark, odd, "stage_tiers"),
                                    read_table(spark, odd, "team_aliases"), os.path.join(base, "table"),
                                    os.path.join(base, "quarantine"), os.path.join(base, "ckpt"), max_files=1)
    got = read_current(spark, os.path.join(base, "table")).select(*live_tables.STAGE_LIVE_COLUMNS).toPandas()
    want = labels.current_stage_labels(spark, odd).toPandas()
    _same(got, want, ["league_id", "SEASON", "TEAM"])


def test_registered_player_stream_matches_reference_sql(spark, sf01):
    from tests import oracle
    oracle.compare(live_tables.live_player_upsert(spark, sf01), live_tables.LIVE_PLAYER_UPSERT_SQL, sf01, 6)


def test_in_season_refresh_equals_batch_features_and_forecast(spark, odd, scratch_dir):
    from courtcast.plans import feature_jobs, linear_models
    from courtcast.streaming.in_season import InSeasonRefresh
    pdir, tdir = os.path.join(scratch_dir, "p"), os.path.join(scratch_dir, "t")
    pfiles = _split(spark, odd, "player_seasons", pdir, pieces=3)
    _split(spark, odd, "team_seasons", tdir, pieces=2)
    job = InSeasonRefresh(spark, read_table(spark, odd, "team_aliases"), os.path.join(scratch_dir, "run"))
    job.refresh(pdir, tdir, max_files=1)
    # A repeated delivery and a restart change nothing.
    shutil.copy(pfiles[0], os.path.join(pdir, "repeat.parquet"))
    job.refresh(pdir, tdir, max_files=1)
    keys = ["league_id", "season", "team"]
    _same(job.feature_table().toPandas(), feature_jobs.season_features_build(spark, odd).toPandas(), keys)
    _same(job.forecast_table().toPandas(), linear_models.in_season_tier_forecast(spark, odd).toPandas(),
          ["league_id", "team"])


def test_tables_stored_as_folders_are_read_whole(spark, odd, scratch_dir):
    for table in ("player_seasons", "team_aliases"):
        read_table(spark, odd, table).repartition(3).write.parquet(os.path.join(scratch_dir, f"{table}.parquet"))
    columns = live_tables.PLAYER_LIVE_COLUMNS
    got = live_tables.live_player_upsert(spark, scratch_dir).toPandas()
    want = labels.current_player_lines(spark, odd).select(*columns).toPandas()
    _same(got, want, ["league_id", "season", "player_id", "team"])


def test_a_later_scrape_can_empty_a_league_season(spark, odd, scratch_dir):
    one = read_table(spark, odd, "player_seasons").where("season = 2024 and gp > 20 and mpg > 10 and team != 'TOT'").limit(1)
    key = one.first()
    teams = read_table(spark, odd, "team_seasons").where(F.col("league_id") == key.league_id)
    teams = teams.where("season = 2024").limit(1).withColumn("team", F.lit(key.team))
    players, team_dir = os.path.join(scratch_dir, "players"), os.path.join(scratch_dir, "teams")
    one.write.parquet(players)
    teams.write.parquet(team_dir)
    job = in_season.InSeasonRefresh(spark, read_table(spark, odd, "team_aliases").limit(0), os.path.join(scratch_dir, "base"))
    job.refresh(players, team_dir)
    assert job.feature_table().count() == 1
    # Made up: the newest scrape says that the team's only player hardly played.
    later = one.withColumn("scraped_at", F.col("scraped_at") + F.expr("interval 1 day")).withColumn("gp", F.lit(1))
    later.write.mode("append").parquet(players)
    job.refresh(players, team_dir)
    assert job.feature_table().count() == 0 and job.forecast_table().count() == 0

import pytest

from courtcast.operators import evaluate
from courtcast.operators.ranking import assign_tiers, jitter_scores, rank_by_score


def test_ranks_cover_ties_missing_scores_and_null_groups(spark):
    rows = [(g, t, s) for g in (1, None) for t, s in (("a", 2.0), ("b", 5.0), ("c", 2.0), ("d", None), ("e", float("nan")))]
    rows += [(2, t, None) for t in "xyz"]
    table = spark.createDataFrame(rows, "league_id long, team string, score double")
    ranked = {(r.league_id, r.team): r["rank"] for r in rank_by_score(table, ["league_id"]).collect()}
    for group in (1, None):
        assert [ranked[group, t] for t in "bacde"] == [1, 2, 3, 4, 5]
    assert [ranked[2, t] for t in "xyz"] == [1, 2, 3]
    assert assign_tiers(table, ["league_id"]).count() == len(rows)


def test_jitter_only_reorders_equal_scores(spark):
    rows = [(1, f"t{i}", float(i // 4)) for i in range(40)]
    table = spark.createDataFrame(rows, "league_id long, team string, score double")
    jittered = sorted(jitter_scores(table, ["league_id"], ["team"]).collect(), key=lambda r: r.jittered)
    assert [r.score for r in jittered] == sorted(r[2] for r in rows)
    assert len({r.jittered for r in jittered}) == len(rows)


def test_models_are_measured_in_one_pass(spark):
    rows = [("a", 1.0, 1, 2), ("a", 4.0, 4, 4), ("a", None, None, 3), ("a", 2.0, 2, None), ("b", 1.0, 1, None)]
    forecast = spark.createDataFrame(rows, "model string, score double, tier int, actual int")
    board = {r["model"]: (r["rmse"], r["accuracy_pct"]) for r in evaluate.leaderboard(forecast).collect()}
    assert board["a"] == pytest.approx((0.5 ** 0.5, 100 / 3)) and board["b"] == (None, None)
    (row,) = evaluate.comparison(forecast).collect()
    assert (row["model"], row["n"], row["correct"]) == ("a", 3, 1) and row["rmse"] == pytest.approx(0.5 ** 0.5)

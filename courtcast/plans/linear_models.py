"""Least-squares jobs: per-league fits, their tests and quality, and tier forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.operators import features as feat
from courtcast.operators import linear
from courtcast.operators.ranking import assign_tiers
from courtcast.operators.subsets import best_subsets
from courtcast.plans import inputs
from courtcast.sources.current_tables import replace_partitions

LEAGUE = ["league_id"]
FORECAST_COLUMNS = ["league_id", "team", "score", "rank", "tier", "actual"]


def _interaction_rows(features: DataFrame) -> DataFrame:
    return feat.interaction_terms(features, ["playoffs"])


def ols_fits(features: DataFrame, first: int = 2020, last: int = 2024) -> DataFrame:
    train = feat.training_rows(features, feat.F13, first_season=first, last_season=last)
    return linear.fit_ols(train, LEAGUE, feat.F13)


def interaction_fits(features: DataFrame) -> DataFrame:
    rows = _interaction_rows(features)
    train = rows.where(F.col("season").between(*inputs.TRAIN_SEASONS)
                       & feat.complete(rows, feat.INTERACTION_MAIN + ["playoffs"]))
    return linear.fit_ols(train, LEAGUE, feat.INTERACTION_TERMS)


def tier_forecast(scored: DataFrame, group_cols=LEAGUE, with_actual: bool = True) -> DataFrame:
    tiers = assign_tiers(scored, list(group_cols), "score", ["team"])
    cols = list(group_cols) + ["team", "score", "rank", "tier"] + (["actual"] if with_actual else [])
    return tiers.select(*cols)


def holdout_ols_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Per league, fit least squares on past seasons and forecast each
    held-out team's post-season tier: score, rank, quota tier and actual label."""
    features = inputs.season_features(spark, root)
    fits = ols_fits(features)
    holdout = features.where(F.col("season") == inputs.HOLDOUT_SEASON)
    scored = linear.score_linear(holdout, fits, LEAGUE, feat.F13).withColumn("actual", F.col("playoffs"))
    return tier_forecast(scored)


def interaction_holdout_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Held-out tier forecast from the ten-term interaction model."""
    features = inputs.season_features(spark, root)
    fits = interaction_fits(features)
    holdout = _interaction_rows(features).where(F.col("season") == inputs.HOLDOUT_SEASON)
    scored = linear.score_linear(holdout, fits, LEAGUE, feat.INTERACTION_TERMS).withColumn("actual", F.col("playoffs"))
    return tier_forecast(scored)


def in_season_tier_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the season in progress from a fit on every completed season."""
    features = inputs.season_features(spark, root)
    fits = ols_fits(features, inputs.TRAIN_SEASONS[0], inputs.HOLDOUT_SEASON)
    current = features.where(F.col("season") == inputs.CURRENT_SEASON)
    scored = linear.score_linear(current, fits, LEAGUE, feat.F13)
    return tier_forecast(scored, with_actual=False)


def write_in_season_forecast(spark: SparkSession, root: str, path: str) -> None:
    """Write the current season's forecast; it replaces that season's earlier forecast, and other seasons stay."""
    forecast = in_season_tier_forecast(spark, root).withColumn("season", F.lit(inputs.CURRENT_SEASON))
    replace_partitions(forecast, path, ["season"])


def ols_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Per league, least-squares coefficients on the thirteen predictors."""
    fits = ols_fits(inputs.season_features(spark, root))
    return fits.select("league_id", "term", "estimate")


def ols_interaction_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Per league, least-squares coefficients of the interaction model."""
    fits = interaction_fits(inputs.season_features(spark, root))
    return fits.select("league_id", "term", "estimate")


def _tagged_fits(features: DataFrame) -> DataFrame:
    return (ols_fits(features).withColumn("model", F.lit("ols"))
            .unionByName(interaction_fits(features).withColumn("model", F.lit("ols_interactions"))))


def ols_term_tests(spark: SparkSession, root: str) -> DataFrame:
    """Estimate, standard error, t and p per league, model and term."""
    fits = _tagged_fits(inputs.season_features(spark, root))
    return fits.select("league_id", "model", "term", "estimate", "std_error", "t_value", "p_value")


def ols_fit_quality(spark: SparkSession, root: str) -> DataFrame:
    """Residual quartiles, sigma, R-squared, adjusted R-squared and F per league and model."""
    features = inputs.season_features(spark, root)
    train = feat.training_rows(features, feat.F13)
    plain = linear.fit_quality(ols_fits(features), train, LEAGUE, feat.F13).withColumn("model", F.lit("ols"))
    rows = _interaction_rows(features)
    itrain = rows.where(F.col("season").between(*inputs.TRAIN_SEASONS)
                        & feat.complete(rows, feat.INTERACTION_MAIN + ["playoffs"]))
    inter = linear.fit_quality(interaction_fits(features), itrain, LEAGUE, feat.INTERACTION_TERMS) \
        .withColumn("model", F.lit("ols_interactions"))
    cols = ["league_id", "model", "n", "df_residual", "resid_min", "resid_q1", "resid_median", "resid_q3",
            "resid_max", "sigma", "r2", "adj_r2", "f_stat", "f_p_value"]
    return plain.select(*cols).unionByName(inter.select(*cols))


def pooled_ols_fit(spark: SparkSession, root: str) -> DataFrame:
    """One least-squares fit over every league's training rows, with term tests."""
    train = feat.training_rows(inputs.season_features(spark, root), feat.F13)
    fits = linear.fit_ols(train.withColumn("pool", F.lit(0)), ["pool"], feat.F13)
    return fits.select("term", "estimate", "std_error", "t_value", "p_value")


def pooled_residual_quartiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of all leagues' training residuals, from a mergeable sketch."""
    features = inputs.season_features(spark, root)
    train = feat.training_rows(features, feat.F13)
    scored = linear.score_linear(train, ols_fits(features), LEAGUE, feat.F13, "__fitted")
    resid = scored.select((F.col("playoffs").cast("double") - F.col("__fitted")).alias("r"))
    qs = [0.25, 0.5, 0.75]
    agg = resid.agg(F.count(F.lit(1)).alias("n"),
                    F.percentile_approx("r", F.array(*[F.lit(q) for q in qs]), accuracy).alias("v"))
    return agg.select(F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("residual")))
                      .alias("i", "z"), "n") \
        .select(F.col("z.q").alias("q"), F.col("n").cast("bigint").alias("n"), F.col("z.residual").alias("residual"))


def rolling_season_backtest(spark: SparkSession, root: str, holdouts=(2022, 2023, 2024, 2025)) -> DataFrame:
    """Refit per league on all earlier seasons for each forecast season; accuracy and error per season.

    A row trains the fits of all later forecast seasons, so all fits are made in one pass.
    """
    features = inputs.season_features(spark, root)
    groups = ["holdout_season", *LEAGUE]
    train = feat.training_rows(features, feat.F13, first_season=inputs.TRAIN_SEASONS[0], last_season=max(holdouts) - 1)
    later = F.explode(F.filter(F.array(*[F.lit(h) for h in holdouts]), lambda h: h > F.col("season")))
    fits = linear.fit_ols(train.withColumn("holdout_season", later), groups, feat.F13)
    held = features.where(F.col("season").isin(*holdouts)).withColumn("holdout_season", F.col("season"))
    scored = linear.score_linear(held, fits, groups, feat.F13).withColumn("actual", F.col("playoffs"))
    labelled = assign_tiers(scored, groups, "score", ["team"]).where(F.col("actual").isNotNull())
    return labelled.groupBy("holdout_season").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("tier") == F.col("actual")).alias("correct"),
        F.try_divide(F.count_if(F.col("tier") == F.col("actual")), F.count(F.lit(1))).cast("double").alias("accuracy"),
        F.sqrt(F.avg(F.when(F.col("score").isNotNull(), F.pow(F.col("actual") - F.col("score"), 2)))).alias("rmse"))


def predictor_set_search(spark: SparkSession, root: str) -> DataFrame:
    """Per league, the best predictors of each number, found by testing every combination on seasons left out of the fit."""
    train = feat.training_rows(inputs.season_features(spark, root), feat.F13)
    return best_subsets(train, "league_id", "season", feat.F13)


# Reference SQL (DuckDB). Least squares per league by successive
# orthogonalisation: each predictor is centred, then residualised on the
# earlier ones with train-only regr_slope windows; the prediction is the
# training mean of the label plus the sum of slope times residualised value.
def sql_least_squares_scores(source: str, predictors: list[str], label: str = "playoffs",
                             group: str = "league_id") -> str:
    w = f"OVER (PARTITION BY {group})"
    p = len(predictors)
    ctes = [f"ls0 AS (SELECT *, {', '.join(f'{x} - avg({x}) FILTER (WHERE is_train) {w} AS r{j}' for j, x in enumerate(predictors))}, "
            f"avg({label}) FILTER (WHERE is_train) {w} AS pred0 FROM {source})"]
    for k in range(p):
        ok = f"(var_pop(r{k}) FILTER (WHERE is_train) {w} > 1e-7 * var_pop({predictors[k]}) FILTER (WHERE is_train) {w})"
        upd = []
        for j in range(k + 1, p):
            upd.append(f"CASE WHEN {ok} THEN r{j} - coalesce(regr_slope(r{j}, r{k}) FILTER (WHERE is_train) {w}, 0) * r{k} "
                       f"- coalesce(regr_intercept(r{j}, r{k}) FILTER (WHERE is_train) {w}, 0) ELSE r{j} END AS r{j}")
        pred = (f"pred{k} + CASE WHEN {ok} THEN coalesce(regr_slope({label}, r{k}) FILTER (WHERE is_train) {w}, 0) * r{k} "
                f"ELSE 0 END AS pred{k + 1}")
        repl = ", ".join(upd)
        ctes.append(f"ls{k + 1} AS (SELECT * {'REPLACE (' + repl + ')' if upd else ''}, {pred} FROM ls{k})")
    present = " AND ".join(f"{x} IS NOT NULL" for x in predictors)
    return ",\n".join(ctes) + f",\nls_scored AS (SELECT *, CASE WHEN {present} THEN pred{p} END AS score FROM ls{p})"


_F13 = ["avg_ortg", "avg_drtg", "avg_ts", "avg_to", "avg_apg", "avg_rpg", "avg_spg", "avg_bpg", "avg_age",
        "pace", "sos", "ediff", "cons"]

SQL_TIER = """CASE WHEN rank <= 1 THEN 6 WHEN rank <= 2 THEN 5 WHEN rank <= 4 THEN 4 WHEN rank <= 8 THEN 3
                   WHEN rank <= 16 THEN 2 WHEN rank <= 20 THEN 1 ELSE 0 END"""


def _sql_holdout(train_lo: int, train_hi: int, target: int, with_actual: bool = True) -> str:
    complete = " AND ".join(f"{x} IS NOT NULL" for x in _F13)
    return ("WITH " + inputs.SEASON_FEATURES_SQL + f""",
src AS (SELECT *, (season BETWEEN {train_lo} AND {train_hi} AND playoffs IS NOT NULL AND {complete}) AS is_train
        FROM features WHERE season BETWEEN {train_lo} AND {train_hi} OR season = {target}),
""" + sql_least_squares_scores("src", _F13) + f""",
ranked AS (SELECT league_id, team, score, playoffs AS actual,
  CAST(row_number() OVER (PARTITION BY league_id ORDER BY score DESC NULLS LAST, team) AS INTEGER) AS rank
  FROM ls_scored WHERE season = {target})
SELECT league_id, team, score, rank, CAST({SQL_TIER} AS INTEGER) AS tier{', actual' if with_actual else ''} FROM ranked""")


HOLDOUT_OLS_TIERS_SQL = _sql_holdout(2020, 2024, 2025)
IN_SEASON_TIER_FORECAST_SQL = _sql_holdout(2020, 2025, 2026, with_actual=False)

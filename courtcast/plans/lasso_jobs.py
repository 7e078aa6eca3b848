"""Lasso jobs on the 91 pairwise terms: folds, penalty grid, path, CV and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.operators import features as feat
from courtcast.operators import lasso
from courtcast.operators.ranking import assign_tiers
from courtcast.plans import inputs

LEAGUE = ["league_id"]
TERM_NAMES = feat.pairwise_names(feat.F13)


def training_terms(features: DataFrame) -> DataFrame:
    """Complete training rows with their 91 pairwise terms."""
    train = feat.training_rows(features, feat.F13)
    return train.select(*feat.FEATURE_KEYS, "playoffs", feat.pairwise_array(feat.F13).alias("terms"))


def folded_training_terms(features: DataFrame) -> DataFrame:
    return lasso.assign_folds(training_terms(features), LEAGUE, ["season", "team"])


def league_lasso(features: DataFrame, outputs: set[str], with_folds: bool) -> DataFrame:
    rows = folded_training_terms(features) if with_folds else training_terms(features)
    return lasso.lasso_tables(rows, LEAGUE, F.col("terms"), "playoffs", TERM_NAMES, outputs,
                              "fold" if with_folds else None)


def cv_fold_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Each league's training rows dealt into five seeded folds of near-equal size."""
    return folded_training_terms(inputs.season_features(spark, root)).select("league_id", "season", "team", "fold")


def lasso_penalty_grid(spark: SparkSession, root: str) -> DataFrame:
    """Per league, the descending lasso penalties derived from the training rows."""
    out = league_lasso(inputs.season_features(spark, root), {"grid"}, False)
    return out.where(F.col("kind") == "grid").select("league_id", "step", "penalty")


def lasso_fit_at_penalty(spark: SparkSession, root: str) -> DataFrame:
    """Per league, the lasso coefficients at a tenth of the largest penalty."""
    out = league_lasso(inputs.season_features(spark, root), {"fixed"}, False)
    return out.where(F.col("kind") == "coef").select("league_id", "term", "estimate")


def lasso_path_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per league and grid penalty, the number of non-zero lasso terms."""
    out = league_lasso(inputs.season_features(spark, root), {"path"}, False)
    return out.where(F.col("kind") == "path").select("league_id", "step", "penalty", "n_nonzero")


def lasso_cv_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per league and grid penalty, five-fold cross-validated error and its standard error."""
    out = league_lasso(inputs.season_features(spark, root), {"curve"}, True)
    return out.where(F.col("kind") == "curve").select("league_id", "step", "penalty", "cv_mse", "cv_se")


def lasso_penalty_choice(spark: SparkSession, root: str) -> DataFrame:
    """Per league, the minimum-error penalty and the largest within one standard error."""
    out = league_lasso(inputs.season_features(spark, root), {"choice"}, True)
    return (out.where(F.col("kind") == "choice").groupBy("league_id")
            .agg(F.max(F.when(F.col("model") == "lasso_min", F.col("penalty"))).alias("lambda_min"),
                 F.max(F.when(F.col("model") == "lasso_1se", F.col("penalty"))).alias("lambda_1se")))


def coefficient_arrays(coefs: DataFrame) -> DataFrame:
    """(model, league_id, coef) with coefficients ordered intercept first."""
    return (coefs.groupBy("model", "league_id")
            .agg(F.sort_array(F.collect_list(F.struct("idx", "estimate"))).alias("__c"))
            .select("model", "league_id", F.transform("__c", lambda s: s["estimate"]).alias("coef")))


def chosen_lasso_scores(features: DataFrame) -> DataFrame:
    """Held-out rows scored by the lasso refits at both chosen penalties (long form)."""
    out = league_lasso(features, {"chosen"}, True)
    coefs = coefficient_arrays(out.where(F.col("kind") == "coef"))
    holdout = features.where(F.col("season") == inputs.HOLDOUT_SEASON).select(
        "league_id", "team", F.col("playoffs").alias("actual"), feat.pairwise_array(feat.F13).alias("terms"))
    models = F.array(F.lit("lasso_min"), F.lit("lasso_1se"))
    long = holdout.withColumn("model", F.explode(models))
    scored = long.join(coefs, ["model", "league_id"], "left")
    return scored.select("model", "league_id", "team", lasso.lasso_score("coef", "terms").alias("score"), "actual")


def lasso_holdout_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Held-out tier forecasts from lasso refits at the two chosen penalties."""
    scored = chosen_lasso_scores(inputs.season_features(spark, root))
    tiers = assign_tiers(scored, ["model", "league_id"], "score", ["team"])
    return tiers.select("model", "league_id", "team", "score", "rank", "tier", "actual")


def pooled_lasso_fit(spark: SparkSession, root: str) -> DataFrame:
    """One lasso fit over every league's training rows at a tenth of the largest penalty."""
    rows = training_terms(inputs.season_features(spark, root)).withColumn("pool", F.lit(0))
    out = lasso.lasso_tables(rows, ["pool"], F.col("terms"), "playoffs", TERM_NAMES, {"fixed"}, None)
    return out.where(F.col("kind") == "coef").select("term", "estimate")

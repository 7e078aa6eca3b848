"""courtcast: forecast how far each team goes in its post-season, on Spark.

The library loads provider exports of player and team season lines, conforms
team codes and keeps the latest scrape of every line, rolls eligible players up
into minutes-weighted team features, fits regressors per league on past seasons
(least squares, lasso, a pruned regression tree and a random forest), scores
the held-out season, turns scores into fixed-quota outcome tiers and compares
the models by error and accuracy.

Every job is a DataFrame-in, DataFrame-out function. Model fitting is driven by
grouped moment tables and level-wise tree statistics that Spark aggregates, so
the work is spread over leagues and over the rows of any single large league.
"""

__all__ = ["session"]

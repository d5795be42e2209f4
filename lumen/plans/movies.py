"""Movie-rating summaries. One movie holds about a tenth of all ratings, so
every per-movie figure is a partial aggregate before it meets the movie table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from lumen.ml.features import train_test
from lumen.ml.products import largest_products
from lumen.operators.joins import count_children
from lumen.operators.stats import mean_with_error
from lumen.operators.windows import add_row_index, empirical_cdf
from lumen.session import cut_lineage
from lumen.sources.tables import load


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and distinct raters per movie, movies without ratings included with zero."""
    movies = load(spark, data_dir, "movies").select("movie_id", "title")
    ratings = load(spark, data_dir, "movie_ratings")
    out = count_children(movies, ratings, "movie_id", "ratings", "user_id", "raters")
    return out.select("movie_id", "title", F.col("ratings").cast("bigint"), F.col("raters").cast("bigint"))


MOVIE_RATING_COUNTS_SQL = """
SELECT m.movie_id, m.title, COUNT(r.movie_id)::BIGINT AS ratings, COUNT(DISTINCT r.user_id)::BIGINT AS raters
FROM movies m LEFT JOIN movie_ratings r ON m.movie_id = r.movie_id GROUP BY m.movie_id, m.title
"""


def movie_mean_with_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per movie with an error of two standard errors, titles attached."""
    stats = mean_with_error(load(spark, data_dir, "movie_ratings"), ["movie_id"], "rating")
    movies = load(spark, data_dir, "movies").select("movie_id", "title")
    return stats.join(movies, "movie_id", "left").select(
        "movie_id", "title", "n", F.col("mean").alias("mean_rating"), "error")


MOVIE_MEAN_WITH_ERROR_SQL = """
SELECT r.movie_id, m.title, COUNT(*)::BIGINT AS n, AVG(rating) AS mean_rating, 2 * STDDEV_SAMP(rating) / SQRT(COUNT(*)) AS error
FROM movie_ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id GROUP BY r.movie_id, m.title
"""


def rating_empirical_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    return empirical_cdf(load(spark, data_dir, "movie_ratings"), "rating", "ratings")


RATING_EMPIRICAL_CDF_SQL = """
WITH c AS (SELECT rating, COUNT(*) AS ratings FROM movie_ratings GROUP BY rating)
SELECT rating, ratings::BIGINT AS ratings, SUM(ratings) OVER (ORDER BY rating) / SUM(ratings) OVER () AS share FROM c
"""


def rating_baselines(train: DataFrame, damping: float = 10.0):
    """Global mean and damped movie and user offsets (the usual baseline of a biased factorization)."""
    mu = train.agg(F.avg("rating")).first()[0]
    items = train.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - F.lit(mu)) / (F.count(F.lit(1)) + damping)).alias("b_item"))
    users = train.join(items, "movie_id").groupBy("user_id").agg(
        (F.sum(F.col("rating") - F.lit(mu) - F.col("b_item")) / (F.count(F.lit(1)) + damping)).alias("b_user"))
    return mu, users, items


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per user and movie: the latest, and of equally late ones the highest."""
    r = load(spark, data_dir, "movie_ratings")
    return r.groupBy("user_id", "movie_id").agg(F.max_by("rating", F.struct("rated_at", "rating")).alias("rating"))


def short_ids(df: DataFrame, col: str, out: str) -> DataFrame:
    """``df`` with an id of 32 bits for each row: ``col`` itself where all its values fit, else the row's place in its order."""
    low, high = df.agg(F.min(col), F.max(col)).first()
    return df.withColumn(out, F.col(col)) if low is None or -2 ** 31 <= low <= high < 2 ** 31 else add_row_index(df, [F.col(col)], out)


def fit_factors(train: DataFrame, iters: int, reg: float, rank: int) -> tuple[ALSModel, float, DataFrame, DataFrame]:
    """ALS on what the damped user and movie baselines leave; returns the model, the mean rating and both baselines.

    ALS takes 32-bit ids only, so the model knows users and movies by ``user_index`` and ``movie_index``,
    which the baselines hold beside the ids.
    """
    mu, users, items = rating_baselines(train)
    users, items = (cut_lineage(short_ids(df, f"{name}_id", f"{name}_index")) for df, name in ((users, "user"), (items, "movie")))
    resid = train.join(users, "user_id").join(items, "movie_id").withColumn(
        "residual", F.col("rating") - F.lit(mu) - F.col("b_user") - F.col("b_item"))
    model = ALS(rank=rank, maxIter=iters, regParam=reg, userCol="user_index", itemCol="movie_index", ratingCol="residual",
                coldStartStrategy="drop", seed=42).fit(resid)
    return model, mu, users, items


def movie_recommender(spark: SparkSession, data_dir: str, iters: int = 5, reg: float = 0.01, rank: int = 10) -> DataFrame:
    """Biased matrix factorization: latest rating per (user, movie), a 70/30 split by a hash of the
    pair, damped user and movie baselines, and ALS on the residuals. Predictions for test pairs whose
    user and movie were both trained, clipped to the 0.5-5 rating scale, with titles attached."""
    train, test = train_test(latest_ratings(spark, data_dir), 0.7, ["user_id", "movie_id"])
    model, mu, users, items = fit_factors(cut_lineage(train), iters, reg, rank)
    warm = test.join(users, "user_id").join(items, "movie_id")
    cold = test.count() - warm.count()
    scored = model.transform(warm)
    pred = F.least(F.lit(5.0), F.greatest(F.lit(0.5), F.lit(mu) + F.col("b_user") + F.col("b_item") + F.col("prediction")))
    titles = load(spark, data_dir, "movies").select("movie_id", "title")
    return scored.join(titles, "movie_id", "left").select(
        "user_id", "movie_id", "title", "rating", pred.cast("double").alias("prediction"),
        F.lit(cold).cast("bigint").alias("cold_start"))


def top_unseen(users: DataFrame, items: DataFrame, k: int, block_rows: int = 100_000, user_rows: int = 20_000) -> DataFrame:
    """The ``k`` items with the highest score that each user has not seen: ``user, item, score, rank`` with ranks from 1.

    ``users`` has ``user, factors, base, seen`` and ``items`` has ``item, factors, base``; a score is the
    product of the factors plus both bases, and equal scores go by item. Each block of users meets each
    block of items in one task.
    """
    users, items = cut_lineage(users), cut_lineage(items)
    blocks = {"user": -(-users.count() // user_rows) or 1, "item": -(-items.count() // block_rows) or 1}

    def dealt(df: DataFrame, own: str, other: str) -> GroupedData:
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)))
        return df.withColumn(f"{own}_block", F.pmod(F.xxhash64(own), F.lit(blocks[own])).cast("int")).withColumn(f"{other}_block", every).groupBy("user_block", "item_block")

    def best(people: pd.DataFrame, films: pd.DataFrame) -> pd.DataFrame:
        if people.empty or films.empty:
            return pd.DataFrame({"user": [], "item": [], "score": []})
        films = films.sort_values("item")
        names, base, offset = films["item"].to_numpy(), films["base"].to_numpy(), people["base"].to_numpy()
        own, factors = (np.array(df["factors"].tolist(), float).reshape(len(df), -1) for df in (people, films))
        seen_by, seen = np.repeat(np.arange(len(people)), people["seen"].map(len)), np.concatenate(people["seen"].tolist()).astype(np.int64)
        place = np.minimum(np.searchsorted(names, seen), len(names) - 1)
        here = names[place] == seen
        x, y = np.column_stack([own, np.ones(len(own))]), np.column_stack([factors, base])
        row, column, score = largest_products(
            x, y, k, 1e-12 * (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1).max() + np.abs(offset)),
            lambda i, j: (own[i] * factors[j]).sum(1) + base[j] + offset[i], (seen_by[here], place[here]))
        return pd.DataFrame({"user": people["user"].to_numpy()[row], "item": names[column], "score": score})

    parts = dealt(users, "user", "item").cogroup(dealt(items, "item", "user"))
    ranked = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return parts.applyInPandas(best, "user long, item long, score double").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def movie_top_picks(spark: SparkSession, data_dir: str, k: int = 10, iters: int = 5, reg: float = 0.01, rank: int = 10) -> DataFrame:
    """The ``k`` movies with the highest predicted rating that each user has not rated yet, among all rated movies."""
    ratings = cut_lineage(latest_ratings(spark, data_dir))
    model, mu, users, items = fit_factors(ratings, iters, reg, rank)
    # at most as many movies per user as there are in the catalogue
    seen = ratings.groupBy("user_id").agg(F.array_sort(F.collect_list("movie_id")).alias("seen"))
    people = seen.join(users, "user_id").join(model.userFactors, F.col("id") == F.col("user_index")).select(
        F.col("user_id").alias("user"), F.col("features").alias("factors"), (F.col("b_user") + mu).alias("base"), "seen")
    films = items.join(model.itemFactors, F.col("id") == F.col("movie_index")).select(
        F.col("movie_id").alias("item"), F.col("features").alias("factors"), F.col("b_item").alias("base"))
    picks = cut_lineage(top_unseen(people, films, k).select(
        F.col("user").alias("user_id"), "rank", F.col("item").alias("movie_id"), F.col("score").alias("prediction")))
    return picks.join(load(spark, data_dir, "movies").select("movie_id", "title"), "movie_id", "left").select("user_id", "rank", "movie_id", "title", "prediction")

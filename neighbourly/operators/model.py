"""The neighbourhood recommender as a fit / predict / recommend object.

Fitting computes each user's mean and top-k neighbours; predicting needs
those plus the ratings, so a fitted model is those three tables. It can be
saved to a folder and served later without recomputing similarities.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neighbourly.operators.neighbours import neighbour_edges, top_neighbours
from neighbourly.operators.predict import (
    Formula,
    neighbour_ratings,
    pair_evidence,
    predict,
    predict_both,
    recommend,
    top_list_evidence,
)
from neighbourly.operators.profiles import user_means
from neighbourly.operators.similarity import BLOCK_SIZE, pearson_similarity

NEIGHBOUR_LIST_TYPE = "array<struct<neighbour_id:string,similarity:double,neighbour_mean:double>>"


@dataclass
class NeighbourhoodModel:
    """User-based collaborative filtering with Pearson similarity.

    k: neighbours per user; min_shared: ignore similarities resting on fewer
    shared movies; by: extra key columns (a fold, a cohort) that split the
    ratings into independent problems fitted in one plan.
    """

    k: int = 5
    method: str | Formula = "centered"
    min_shared: int | None = None
    by: list[str] = field(default_factory=list)
    block_size: int = BLOCK_SIZE

    def fit(self, ratings: DataFrame) -> "FittedNeighbourhoodModel":
        rated = ratings.select(*self.by, "user_id", "item_id", "rating")
        sims = pearson_similarity(rated, by=self.by, block_size=self.block_size)
        edges = neighbour_edges(sims, by=self.by)
        neighbours = top_neighbours(edges, self.k, by=self.by, min_shared=self.min_shared)
        return FittedNeighbourhoodModel(
            ratings=rated,
            means=user_means(rated, self.by),
            neighbours=neighbours,
            k=self.k,
            method=self.method,
            by=list(self.by),
        )


@dataclass
class FittedNeighbourhoodModel:
    ratings: DataFrame
    means: DataFrame
    neighbours: DataFrame
    k: int
    method: str | Formula = "centered"
    by: list[str] = field(default_factory=list)

    def evidence(self) -> DataFrame:
        return neighbour_ratings(self.neighbours, self.ratings, self.means, self.by)

    def list_evidence(self, top: int, exclude_rated: bool = False) -> DataFrame:
        """The evidence that top lists by the built-in formulas need (all of it when top <= 0)."""
        if top <= 0:
            return self.evidence()
        exclude = self.ratings if exclude_rated else None
        return top_list_evidence(self.neighbours, self.ratings, self.means, top, self.by, exclude)

    def predict_all(self, method: str | Formula | None = None) -> DataFrame:
        """Predictions for every (user, movie) some neighbour rated."""
        return predict(self.evidence(), method or self.method, self.by, max_rank=self.k)

    def predict(self, pairs: DataFrame, method: str | Formula | None = None) -> DataFrame:
        """``pairs`` with a ``prediction`` column (null where none exists)."""
        keys = [*self.by, "user_id", "item_id"]
        evidence = pair_evidence(self.neighbours, self.ratings, self.means, pairs, self.by)
        predicted = predict(evidence, method or self.method, self.by, max_rank=self.k).select(*keys, "prediction")
        return pairs.join(predicted, keys, "left")

    def predict_both(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with ``weighted`` and ``centered`` predictions."""
        keys = [*self.by, "user_id", "item_id"]
        evidence = pair_evidence(self.neighbours, self.ratings, self.means, pairs, self.by)
        predicted = predict_both(evidence, self.by, max_rank=self.k).drop("n_evidence")
        return pairs.join(predicted, keys, "left")

    def recommend(
        self,
        top: int = 3,
        titles: DataFrame | None = None,
        exclude_rated: bool = False,
        method: str | Formula | None = None,
    ) -> DataFrame:
        method = method or self.method
        exclude = self.ratings if exclude_rated else None
        evidence = self.list_evidence(top, exclude_rated) if isinstance(method, str) else self.evidence()
        return recommend(predict(evidence, method, self.by, max_rank=self.k), top, titles, exclude, self.by)

    def save(self, path: str, snapshot: str = "") -> None:
        """Write means, neighbours and ratings as parquet plus a small JSON
        record of k and the ratings snapshot used."""
        self.means.write.mode("errorifexists").parquet(f"{path}/means")
        self.neighbours.write.mode("errorifexists").parquet(f"{path}/neighbours")
        self.ratings.write.mode("errorifexists").parquet(f"{path}/ratings")
        meta = {"k": self.k, "by": self.by, "snapshot": snapshot}
        spark = self.ratings.sparkSession
        spark.createDataFrame([(json.dumps(meta),)], ["meta"]).coalesce(1).write.mode(
            "errorifexists"
        ).text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedNeighbourhoodModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return cls(
            ratings=spark.read.parquet(f"{path}/ratings"),
            means=spark.read.parquet(f"{path}/means"),
            neighbours=spark.read.parquet(f"{path}/neighbours"),
            k=int(meta["k"]),
            by=list(meta["by"]),
        )

    def summary(self) -> DataFrame:
        """One row per user: rating count, mean and ranked neighbours."""
        keys = [*self.by, "user_id"]
        lists = self.neighbours.groupBy(*keys).agg(
            F.sort_array(
                F.collect_list(F.struct("rank", "neighbour_id", "similarity", "neighbour_mean"))
            ).alias("_ranked")
        )
        return self.means.join(lists, keys, "left").select(
            *keys,
            "n_ratings",
            "mean_rating",
            F.coalesce(
                F.transform(
                    F.col("_ranked"),
                    lambda e: F.struct(
                        e["neighbour_id"].alias("neighbour_id"),
                        e["similarity"].alias("similarity"),
                        e["neighbour_mean"].alias("neighbour_mean"),
                    ),
                ),
                F.array().cast(NEIGHBOUR_LIST_TYPE),
            ).alias("neighbours"),
        )

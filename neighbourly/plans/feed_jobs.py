"""Jobs over the rating feed. Each takes (spark, data_dir) and returns a
DataFrame; ``data_dir`` holds the input tables as ``<name>.parquet``.

The feed is first reduced to the current ratings table R (one row per user
and movie, see :func:`ingest_rating_feed`); every other job starts from R.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neighbourly.operators import approx, backtest, core, evaluation, graph, items, levels, neighbours, predict, profiles, similarity
from neighbourly.operators.model import FittedNeighbourhoodModel, NeighbourhoodModel
from neighbourly.sources import feed
from neighbourly.sources.tables import VersionedTable, input_fingerprint, job_folder, materialized, read_table

K = 5
TOP = 3
MIN_SHARED = 5
BACKTEST_CUTOFFS = ["2016-04-01", "2016-07-01", "2016-10-01"]


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_events")


def feed_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the feed job writes R and the quarantine for this version of
    the feed."""
    return job_folder(spark, "feed", data_dir, input_fingerprint(spark, data_dir, ["rating_events"]))


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """R with its title, rated_at and event_id columns: the table the feed
    job wrote for this version of the feed, running the job first when it
    has not run yet. Every job over the feed starts from it."""
    table = VersionedTable(spark, f"{feed_folder(spark, data_dir)}/ratings")
    if table.exists():
        return table.read()
    return ingest_rating_feed(spark, data_dir)


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """R as (user_id, item_id, rating)."""
    return feed.ratings_of(current_ratings(spark, data_dir))


def _similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson similarities over R, built once per version of the feed."""
    return materialized(
        spark, "similarities", data_dir, ["rating_events"], lambda: similarity.pearson_similarity(ratings(spark, data_dir))
    )


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbours.neighbour_edges(_similarities(spark, data_dir))


def _model(spark: SparkSession, data_dir: str, k: int = K) -> FittedNeighbourhoodModel:
    """The neighbourhood model fitted on R. Its user means and top-k
    neighbours are written once per version of the feed (and k) and shared
    by the prediction and recommendation jobs."""
    rated = ratings(spark, data_dir)
    means = materialized(spark, "user_means", data_dir, ["rating_events"], lambda: profiles.user_means(rated))
    top = materialized(
        spark,
        f"top_neighbours_k{k}",
        data_dir,
        ["rating_events"],
        lambda: neighbours.top_neighbours(_edges(spark, data_dir), k),
    )
    return FittedNeighbourhoodModel(ratings=rated, means=means, neighbours=top, k=k)


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.item_titles(current_ratings(spark, data_dir))


# -- feed cleaning -----------------------------------------------------------


def dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.dedupe_feed(events(spark, data_dir))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.clean_ratings(events(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_quarantine(events(spark, data_dir))


def write_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write R and the quarantine as tables under ``out_dir`` and return R
    read back. Each run writes new complete versions, so a stopped run
    leaves the previous tables current and a rerun replaces them."""
    raw = events(spark, data_dir)
    VersionedTable(spark, f"{out_dir}/quarantine").write(feed.feed_quarantine(raw))
    return VersionedTable(spark, f"{out_dir}/ratings").write(feed.ingest_rating_feed(raw))


def ingest_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_ingest(spark, data_dir, feed_folder(spark, data_dir))


# -- profiles and aggregates -------------------------------------------------


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_profiles(ratings(spark, data_dir))


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.item_profiles(ratings(spark, data_dir))


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_means(ratings(spark, data_dir))


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.item_rating_stats(current_ratings(spark, data_dir))


def co_rating_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.co_rating_load(ratings(spark, data_dir))


# -- pairs and similarity ----------------------------------------------------


def user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.user_pairs(ratings(spark, data_dir))


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.co_ratings(ratings(spark, data_dir))


def pearson_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _similarities(spark, data_dir)


def pearson_similarity_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.pearson_similarity_all_pairs(ratings(spark, data_dir))


def neighbour_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _edges(spark, data_dir)


def neighbour_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbours.neighbour_lists(_edges(spark, data_dir))


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).neighbours


def top_neighbours_min_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbours.top_neighbours(_edges(spark, data_dir), K, min_shared=MIN_SHARED)


def mutual_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbours.mutual_neighbours(top_neighbours(spark, data_dir))


def cold_start_users(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = _edges(spark, data_dir)
    return neighbours.cold_start_users(ratings(spark, data_dir), edges, _model(spark, data_dir).neighbours)


def similarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbours.similarity_histogram(_similarities(spark, data_dir))


def neighbour_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    top = top_neighbours(spark, data_dir)
    found = graph.connected_components(top.select(F.col("user_id").alias("src"), F.col("neighbour_id").alias("dst")))
    return found.select(
        F.col("vertex").alias("user_id"), F.col("component").alias("component_id"), "component_size"
    )


# -- prediction and recommendation -------------------------------------------


def neighbour_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).evidence()


def predict_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).predict_all("weighted")


def predict_mean_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).predict_all("centered")


def predict_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example of a caller-supplied formula: mean-centred prediction
    normalised by the sum of absolute similarities."""
    return _model(spark, data_dir).predict_all(predict.absolute_weight_formula)


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _model(spark, data_dir)
    requests = read_table(spark, data_dir, "rating_requests")
    return predict.predict_requests(requests, model.neighbours, model.ratings, model.means, max_rank=model.k)


def recommend_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).recommend(TOP, _titles(spark, data_dir), method="weighted")


def recommend_mean_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).recommend(TOP, _titles(spark, data_dir), method="centered")


def recommend_unrated(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).recommend(TOP, _titles(spark, data_dir), exclude_rated=True, method="centered")


def ranked_predictions(spark: SparkSession, data_dir: str, top: int = 0) -> DataFrame:
    """Ranked lists of both formulas, with a method column."""
    model = _model(spark, data_dir)
    both = predict.predict_both(model.list_evidence(top), max_rank=model.k)
    titles = _titles(spark, data_dir)
    lists = []
    for method in ("weighted", "centered"):
        scored = both.select("user_id", "item_id", F.col(method).alias("prediction"))
        ranked = predict.recommend(scored, top, titles).withColumn("method", F.lit(method))
        lists.append(ranked)
    return lists[0].unionByName(lists[1]).select("user_id", "method", "rank", "item_id", "title", "score")


def rank_all_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's full ranked lists, written as a table and read back."""
    table = VersionedTable(spark, job_folder(spark, "ranked_predictions", data_dir))
    return table.write(ranked_predictions(spark, data_dir, top=0))


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ratings(spark, data_dir)
    lists = ranked_predictions(spark, data_dir, top=TOP)
    n_users = r.select(F.count_distinct("user_id")).scalar()
    n_items = r.select(F.count_distinct("item_id")).scalar()
    methods = r.sparkSession.range(1).select(F.explode(F.array(F.lit("weighted"), F.lit("centered"))).alias("method"))
    reached = lists.groupBy("method").agg(
        F.count_distinct("user_id").alias("n_served"), F.count_distinct("item_id").alias("n_recommended")
    )
    return methods.join(reached, "method", "left").select(
        "method",
        n_users.alias("n_users"),
        F.coalesce(F.col("n_served"), F.lit(0).cast("long")).alias("n_served"),
        n_items.alias("n_items"),
        F.coalesce(F.col("n_recommended"), F.lit(0).cast("long")).alias("n_recommended"),
        F.when(n_items > 0, F.coalesce(F.col("n_recommended"), F.lit(0)) / n_items).alias("item_share"),
    )


def item_neighbour_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarities between movies, built once per version of the feed."""
    return materialized(
        spark, "item_similarities", data_dir, ["rating_events"], lambda: items.item_similarity(ratings(spark, data_dir))
    )


def recommend_from_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three unrated movies by the user's own ratings of similar ones."""
    return items.recommend_from_items(
        ratings(spark, data_dir), item_neighbour_similarity(spark, data_dir), _titles(spark, data_dir), K, MIN_SHARED, TOP
    )


def rating_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How generous each user and how well liked each movie is."""
    return levels.rating_levels(ratings(spark, data_dir))


def user_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, how far current ratings moved from the first ones."""
    return profiles.user_rating_drift(feed.valid_submissions(events(spark, data_dir)))


# -- focus lists -------------------------------------------------------------


def _focus(spark: SparkSession, data_dir: str, lists: list[str] | None = None) -> DataFrame:
    users = read_table(spark, data_dir, "focus_users")
    if lists:
        users = users.where(F.col("list_name").isin(lists))
    return users.select("user_id").distinct()


def focus_user_neighbours(spark: SparkSession, data_dir: str, lists: list[str] | None = None, k: int = K) -> DataFrame:
    top = _model(spark, data_dir, k).neighbours
    return top.join(_focus(spark, data_dir, lists), "user_id", "left_semi").select(
        "user_id", "rank", "neighbour_id", "similarity", "neighbour_shared_mean", "neighbour_mean"
    )


def focus_user_recommendations(
    spark: SparkSession, data_dir: str, lists: list[str] | None = None, k: int = K, top: int = TOP
) -> DataFrame:
    """Top lists of both formulas for focus users. The focus users are
    applied before predicting, so only their evidence is built."""
    model = _model(spark, data_dir, k)
    focus = _focus(spark, data_dir, lists)
    focused = FittedNeighbourhoodModel(
        ratings=model.ratings,
        means=model.means,
        neighbours=model.neighbours.join(focus, "user_id", "left_semi"),
        k=k,
    )
    both = predict.predict_both(focused.list_evidence(top), max_rank=focused.k)
    titles = _titles(spark, data_dir)
    out = []
    for method in ("weighted", "centered"):
        scored = both.select("user_id", "item_id", F.col(method).alias("prediction"))
        out.append(predict.recommend(scored, top, titles).withColumn("method", F.lit(method)))
    return out[0].unionByName(out[1]).select("user_id", "method", "rank", "item_id", "title", "score")


# -- evaluation --------------------------------------------------------------


def kfold_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.kfold_splits(ratings(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.holdout_split(ratings(spark, data_dir))


def holdout_split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    r = current_ratings(spark, data_dir).select("user_id", "item_id", "rating", "rated_at")
    return evaluation.holdout_split(r, order="time")


def holdout_split_two_thirds(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.holdout_split(ratings(spark, data_dir), rule="two_thirds")


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.training_set(evaluation.holdout_flags(ratings(spark, data_dir)))


def user_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    errors = evaluation.cross_validated_user_errors(ratings(spark, data_dir))
    return errors.select("fold", "user_id", "n_requested", "n_predicted", "rmse")


def fold_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    errors = evaluation.cross_validated_user_errors(ratings(spark, data_dir))
    return evaluation.fold_errors(errors).select("fold", "n_users", "error")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.cross_validate(ratings(spark, data_dir)).select("n_folds", "error")


def cross_validate_predicted_only(spark: SparkSession, data_dir: str) -> DataFrame:
    errors = evaluation.cross_validated_user_errors(ratings(spark, data_dir))
    folds = evaluation.fold_errors(errors, column="rmse_predicted")
    return evaluation.overall_error(folds).select("n_folds", "n_users", "error")


def cross_validate_no_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _model(spark, data_dir)
    errors = evaluation.no_refit_user_errors(model.ratings, model.neighbours, model.means, max_rank=model.k)
    return evaluation.overall_error(evaluation.fold_errors(errors)).select("n_folds", "error")


def cross_validate_two_thirds(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.cross_validate(ratings(spark, data_dir), rule="two_thirds").select("n_folds", "error")


def cross_validate_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    r = current_ratings(spark, data_dir).select("user_id", "item_id", "rating", "rated_at")
    return evaluation.cross_validate(r, order="time").select("n_folds", "error")


def evaluate_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generic protocol with the default splitter and the neighbourhood
    model refitted per fold (``fold`` as a key column)."""
    result = evaluation.evaluate_custom(
        ratings(spark, data_dir),
        evaluation.default_splitter,
        lambda train: NeighbourhoodModel(k=K, by=["fold"]).fit(train),
    )
    return result.select("n_folds", "error")


def compare_prediction_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.cross_validate_methods(ratings(spark, data_dir))


def tune_neighbour_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.tune_neighbour_count(ratings(spark, data_dir))


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often users went on to rate what they would have been recommended."""
    return backtest.backtest(events(spark, data_dir), BACKTEST_CUTOFFS, K, TOP)


# -- model persistence -------------------------------------------------------


MODEL_MARKER = "meta/_SUCCESS"


def save_model(spark: SparkSession, data_dir: str, out_dir: str, k: int = K) -> str:
    """Fit on R and save the model as a new version of ``out_dir``; the
    metadata is written last and marks the version complete."""
    path = VersionedTable(spark, out_dir, MODEL_MARKER).new_version_path()
    _model(spark, data_dir, k).save(path, snapshot=input_fingerprint(spark, data_dir, ["rating_events"]))
    return path


def _model_folder(spark: SparkSession, data_dir: str) -> str:
    """Models of one state of the feed; a grown feed has a folder of its own,
    so requests are never answered from an outdated model."""
    return job_folder(spark, "model", data_dir, input_fingerprint(spark, data_dir, ["rating_events"]))


def fit_neighbourhood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    path = save_model(spark, data_dir, _model_folder(spark, data_dir))
    return FittedNeighbourhoodModel.load(spark, path).summary()


def score_requests_from_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests from a saved model; the model is saved first when the
    folder holds none."""
    root = _model_folder(spark, data_dir)
    saved = VersionedTable(spark, root, MODEL_MARKER).current_path()
    if saved is None:
        saved = save_model(spark, data_dir, root)
    model = FittedNeighbourhoodModel.load(spark, saved)
    requests = read_table(spark, data_dir, "rating_requests")
    return predict.predict_requests(requests, model.neighbours, model.ratings, model.means, max_rank=model.k)


# -- approximate -------------------------------------------------------------


def approx_item_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_item_raters(feed.valid_submissions(events(spark, data_dir)))


def approx_item_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_item_median(ratings(spark, data_dir))


def evaluation_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest part of R for comparing recommenders: every user has ratings
    left to learn from when ten are held out, and every movie links users."""
    return core.dense_core(current_ratings(spark, data_dir), user_least=evaluation.HOLD_OUT + 1)

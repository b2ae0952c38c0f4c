"""Jobs over the survey spreadsheets (tables ``sheets`` and
``sheet_lines``). Each takes (spark, data_dir) and returns a DataFrame.

Cohorts are independent problems: every recommender step runs with
``cohort_id`` as an extra key, so all cohorts are solved in one plan and
users of different cohorts are never compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neighbourly.functions.columns import label_item_id, label_title
from neighbourly.operators import evaluation, neighbours, predict, profiles, similarity
from neighbourly.sources import surveys
from neighbourly.sources.tables import VersionedTable, job_folder, materialized, read_table

K = 5
TOP = 3
BY = ["cohort_id"]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sheets"), read_table(spark, data_dir, "sheet_lines")


def unpivot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return surveys.unpivot_matrix(*_inputs(spark, data_dir))


def read_user_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return surveys.read_user_matrix(*_inputs(spark, data_dir))


def read_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return surveys.read_item_matrix(*_inputs(spark, data_dir))


def survey_header_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, loaded or newly arrived, whose header is missing or whose first
    line is data, with the reason."""
    found = []
    for source, lines, key in (("sheets", "sheet_lines", "sheet_id"), ("uploads", "upload_lines", "upload_id")):
        files = read_table(spark, data_dir, source).withColumnRenamed(key, "sheet_id")
        problems = surveys.header_problems(files, read_table(spark, data_dir, lines).withColumnRenamed(key, "sheet_id"))
        found.append(
            problems.join(files, "sheet_id").select(
                F.lit(source).alias("source"), F.col("sheet_id").alias("file_id"), "cohort_id", "layout", "file_name", "reason"
            )
        )
    return found[0].unionByName(found[1])


def observed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return surveys.observed_ratings(*_inputs(spark, data_dir))


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie catalogue (item_id, title) from every label in the survey
    files and the feed."""
    feed_labels = (
        read_table(spark, data_dir, "rating_events")
        .where(F.col("item_label").isNotNull())
        .select(F.col("item_label").alias("label"))
    )
    labels = surveys.survey_labels(*_inputs(spark, data_dir)).unionByName(feed_labels)
    return labels.select(
        label_item_id(F.col("label")).alias("item_id"), label_title(F.col("label")).alias("title")
    ).distinct()


def sheet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return surveys.sheet_summary(*_inputs(spark, data_dir))


def survey_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return surveys.file_versions(*_inputs(spark, data_dir))


def survey_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return surveys.survey_current_ratings(*_inputs(spark, data_dir))


def survey_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return surveys.survey_layout_check(*_inputs(spark, data_dir))


def pearson_similarity_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity of the user lines of every ``user_rows`` file, aligned by
    column position."""
    vectors = surveys.dense_vectors(*_inputs(spark, data_dir))
    sims = similarity.pearson_similarity(vectors, by=["sheet_id"], item="position")
    return sims.select("sheet_id", *similarity.SIMILARITY_COLUMNS)


def cohort_layout_ratings(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    """Ratings of each cohort's latest file of one layout (first occurrence
    per user and movie, unrated cells dropped), parsed once per version of
    the survey tables and shared by every survey job."""
    sheets, lines = _inputs(spark, data_dir)
    return materialized(
        spark,
        f"survey_{layout}_ratings",
        data_dir,
        ["sheets", "sheet_lines"],
        lambda: surveys.cohort_ratings(sheets, lines, layout),
    )


def cohort_neighbours(user_side: DataFrame, k: int = K) -> DataFrame:
    """Top-k neighbours per cohort from its latest ``user_rows`` ratings."""
    rated = user_side.select(*BY, "user_id", "item_id", "rating")
    sims = similarity.pearson_similarity(rated, by=BY)
    return neighbours.top_neighbours(neighbours.neighbour_edges(sims, by=BY), k, by=BY)


def survey_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    top = cohort_neighbours(cohort_layout_ratings(spark, data_dir, surveys.USER_ROWS))
    return top.select(*BY, "user_id", "rank", "neighbour_id", "similarity", "neighbour_shared_mean", "neighbour_mean")


def cohort_recommendations(
    user_side: DataFrame, item_side: DataFrame, method: str, k: int = K, top: int = TOP
) -> DataFrame:
    """Per cohort with both layouts: neighbours and means from the
    ``user_rows`` ratings, evidence from the ``item_rows`` ratings."""
    top_n = cohort_neighbours(user_side, k)
    means = profiles.user_means(user_side.select(*BY, "user_id", "item_id", "rating"), BY)
    evidence = predict.neighbour_ratings(top_n, item_side.select(*BY, "user_id", "item_id", "rating"), means, BY)
    predictions = predict.predict(evidence, method, BY, max_rank=k)
    titles = item_side.groupBy(*BY, "item_id").agg(F.min_by("title", "line_no").alias("title"))
    return predict.recommend(predictions, top, titles, by=BY).select(
        *BY, "user_id", "rank", "item_id", "title", "score"
    )


def _both_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        cohort_layout_ratings(spark, data_dir, surveys.USER_ROWS),
        cohort_layout_ratings(spark, data_dir, surveys.ITEM_ROWS),
    )


def survey_recommend_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_recommendations(*_both_sides(spark, data_dir), "weighted")


def survey_recommend_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_recommendations(*_both_sides(spark, data_dir), "centered")


def cohort_cross_validation(item_side: DataFrame, k: int = K) -> DataFrame:
    """Five-fold cross-validated mean-centred error per cohort on its
    latest ``item_rows`` ratings."""
    rated = item_side.select(*BY, "user_id", "item_id", "rating")
    result = evaluation.cross_validate(rated, by=BY, k_neighbours=k)
    users = rated.groupBy(*BY).agg(F.count_distinct("user_id").alias("n_users"))
    return users.join(result.drop("n_users"), BY, "left").select(
        *BY,
        F.coalesce(F.col("n_folds"), F.lit(0)).alias("n_folds"),
        "n_users",
        "error",
    )


def survey_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_cross_validation(cohort_layout_ratings(spark, data_dir, surveys.ITEM_ROWS))


def demo_sections(
    user_side: DataFrame,
    item_side: DataFrame,
    cohorts: list[int] | None = None,
    k: int = K,
    top: int = TOP,
) -> dict[str, DataFrame]:
    """The demo's four result tables, optionally for chosen cohorts only."""
    if cohorts is not None:
        user_side = user_side.where(F.col("cohort_id").isin(cohorts))
        item_side = item_side.where(F.col("cohort_id").isin(cohorts))
    cols = ["cohort_id", "user_id", "rank", "ref", "value"]
    near = cohort_neighbours(user_side, k).select(
        *BY, "user_id", "rank", F.col("neighbour_id").alias("ref"), F.col("similarity").alias("value")
    )
    out = {"neighbours": near.select(*cols)}
    for method, name in (("weighted", "weighted"), ("centered", "centered")):
        recs = cohort_recommendations(user_side, item_side, method, k, top)
        out[name] = recs.select(*BY, "user_id", "rank", F.col("item_id").alias("ref"), F.col("score").alias("value"))
    error = cohort_cross_validation(item_side, k).select(
        *BY,
        F.lit(None).cast("string").alias("user_id"),
        F.col("n_folds").alias("rank"),
        F.lit(None).cast("string").alias("ref"),
        F.col("error").alias("value"),
    )
    out["error"] = error
    return {name: df.select(*cols).withColumn("section", F.lit(name)) for name, df in out.items()}


def run_survey_demo(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    cohorts: list[int] | None = None,
    k: int = K,
    top: int = TOP,
) -> DataFrame:
    """Write one table per section under ``out_dir`` (a new complete version
    each run) and return their union."""
    written = []
    for name, df in demo_sections(*_both_sides(spark, data_dir), cohorts, k, top).items():
        written.append(VersionedTable(spark, f"{out_dir}/{name}").write(df))
    union = written[0]
    for df in written[1:]:
        union = union.unionByName(df)
    return union.select("section", "cohort_id", "user_id", "rank", "ref", "value")


def survey_demo_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_survey_demo(spark, data_dir, job_folder(spark, "survey_demo", data_dir))


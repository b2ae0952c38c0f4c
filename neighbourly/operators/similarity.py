"""Co-ratings and Pearson similarity between users.

The pair work is a self-join of the ratings on the movie: a movie with n
raters gives n(n-1)/2 pairs. Rather than a cartesian product of users, only
users who share a movie ever meet. A popular movie would still put all of its
pairs into one task, so movies with many raters are split into blocks of
raters (see :func:`blocked_item_join`), which spreads their pairs over many
tasks while every pair is produced exactly once.

Similarity is computed from six sums per pair. On ratings that are multiples
of a half star every sum is exact, so the result does not depend on row
order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neighbourly.functions.columns import round3
from neighbourly.operators.profiles import user_means
from neighbourly.operators.skew import every_part, part_of, with_parts

# Raters per block of a hot movie; one task then pairs at most
# BLOCK_SIZE x BLOCK_SIZE ratings of that movie.
BLOCK_SIZE = 1024

# Users per block when all pairs of users are listed.
PAIR_BLOCK_USERS = 2048

SIMILARITY_COLUMNS = [
    "user_a",
    "user_b",
    "n_shared",
    "similarity",
    "shared_mean_a",
    "shared_mean_b",
    "mean_a",
    "mean_b",
]


def _blocks(n: Column, size: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(n / F.lit(size))).cast("int")


def blocked_item_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_user: str = "user_a",
    right_user: str = "user_b",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Inner join of two rater tables on ``keys`` (a movie), with hot movies
    split into blocks.

    A movie with n raters on the right gets b = ceil(n / block_size) blocks.
    Each left rater falls in block hash(user) mod b and is copied to the b
    block pairs (own block, j); each right rater to the b pairs (j, own
    block). Every (left, right) rater pair meets in exactly one block pair,
    and one task sees at most about block_size^2 pairs. Movies with at most
    block_size raters (b = 1) are not copied at all, and only the number of
    blocks of hot movies is looked up, so their raters never meet in one task.
    """
    raters = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block_size)
    hot = raters.select(*keys, _blocks(F.col("_n"), block_size).alias("_parts"))
    left_b = (
        with_parts(left, hot, keys)
        .withColumn("_ba", part_of(left_user))
        .withColumn("_bb", every_part())
        .drop("_parts")
    )
    right_b = (
        with_parts(right, hot, keys)
        .withColumn("_bb", part_of(right_user))
        .withColumn("_ba", every_part())
        .drop("_parts")
    )
    return left_b.join(right_b, [*keys, "_ba", "_bb"]).drop("_ba", "_bb")


def _rater_sides(ratings: DataFrame, by: list[str], item: str, with_means: bool):
    cols = [*by, item, "user_id", "rating"]
    rated = ratings.select(*cols)
    if with_means:
        means = user_means(ratings, by).select(*by, "user_id", "mean_rating")
        rated = rated.join(means, [*by, "user_id"])
    a = [F.col("user_id").alias("user_a"), F.col("rating").alias("x")]
    b = [F.col("user_id").alias("user_b"), F.col("rating").alias("y")]
    if with_means:
        a.append(F.col("mean_rating").alias("mean_a"))
        b.append(F.col("mean_rating").alias("mean_b"))
    return rated.select(*by, item, *a), rated.select(*by, item, *b)


def co_ratings(
    ratings: DataFrame, by: list[str] | None = None, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Every movie two users both rated, once per unordered pair
    (user_a < user_b as text), with both ratings."""
    by = by or []
    left, right = _rater_sides(ratings, by, "item_id", with_means=False)
    joined = blocked_item_join(left, right, [*by, "item_id"], block_size=block_size)
    return joined.where(F.col("user_a") < F.col("user_b")).select(
        *by, "user_a", "user_b", "item_id", F.col("x").alias("rating_a"), F.col("y").alias("rating_b")
    )


def pair_sums(pairs: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """The sums Pearson needs, per pair. ``carry`` columns are constant per
    pair (such as the users' overall means) and ride along.

    The two ratings are sent to their pair and only added up there: a task
    rarely sees a pair more than once, and ten sums for it take several times
    the room of the ratings."""
    x, y = F.col("x"), F.col("y")
    met = pairs.select(*keys, "x", "y", *carry).repartition(*keys)
    return met.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_shared"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"),
        F.sum(x * y).alias("sxy"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
        F.min(y).alias("min_y"),
        F.max(y).alias("max_y"),
        *[F.max(c).alias(c) for c in carry],
    )


def similarity_from_sums() -> Column:
    """Pearson correlation from the pair sums, rounded to 3 decimals; null
    when either side is constant over the shared movies (so always with one
    shared movie). Never NaN."""
    n, sx, sy = F.col("n_shared"), F.col("sx"), F.col("sy")
    num = n * F.col("sxy") - sx * sy
    dx = n * F.col("sxx") - sx * sx
    dy = n * F.col("syy") - sy * sy
    defined = (
        (F.col("min_x") < F.col("max_x"))
        & (F.col("min_y") < F.col("max_y"))
        & (dx > 0)
        & (dy > 0)
    )
    r = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), num / F.sqrt(dx * dy)))
    return F.when(defined, round3(r))


def pearson_similarity(
    ratings: DataFrame,
    by: list[str] | None = None,
    item: str = "item_id",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Pearson similarity for every unordered pair of users sharing at least
    one movie: n_shared, similarity, both shared means (3 decimals) and both
    overall means (unrounded).

    ``ratings`` must hold one row per (user, movie). ``by`` lists extra key
    columns (a fold, a cohort, a file) that separate independent problems.
    """
    by = by or []
    left, right = _rater_sides(ratings, by, item, with_means=True)
    joined = blocked_item_join(left, right, [*by, item], block_size=block_size)
    pairs = joined.where(F.col("user_a") < F.col("user_b"))
    sums = pair_sums(pairs, [*by, "user_a", "user_b"], ["mean_a", "mean_b"])
    return sums.select(
        *by,
        "user_a",
        "user_b",
        "n_shared",
        similarity_from_sums().alias("similarity"),
        round3(F.col("sx") / F.col("n_shared")).alias("shared_mean_a"),
        round3(F.col("sy") / F.col("n_shared")).alias("shared_mean_b"),
        "mean_a",
        "mean_b",
    )


def user_pairs(users: DataFrame, by: list[str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """Every unordered pair of different users (user_a < user_b as text).

    The output is quadratic by definition. It is produced as an equi-join of
    user blocks: each user is copied once per block, block pairs are spread
    over tasks, and no task builds more than about PAIR_BLOCK_USERS^2 pairs.
    ``carry`` columns of ``users`` are attached to both sides as ``<col>_a``
    and ``<col>_b``.
    """
    by = by or []
    carry = carry or []
    distinct = users.select(*by, "user_id", *carry).dropDuplicates([*by, "user_id"])
    n_blocks = distinct.agg(_blocks(F.count(F.lit(1)), PAIR_BLOCK_USERS)).scalar()
    blocked = distinct.withColumn("_nb", n_blocks)
    left = blocked.select(
        *by,
        F.col("user_id").alias("user_a"),
        *[F.col(c).alias(f"{c}_a") for c in carry],
        F.pmod(F.xxhash64("user_id"), F.col("_nb")).cast("int").alias("_ba"),
        F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_bb"),
    )
    right = blocked.select(
        *by,
        F.col("user_id").alias("user_b"),
        *[F.col(c).alias(f"{c}_b") for c in carry],
        F.pmod(F.xxhash64("user_id"), F.col("_nb")).cast("int").alias("_bb"),
        F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_ba"),
    )
    return (
        left.join(right, [*by, "_ba", "_bb"])
        .where(F.col("user_a") < F.col("user_b"))
        .drop("_ba", "_bb")
    )


def pearson_similarity_all_pairs(ratings: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Similarity for every pair of users, including pairs with no shared
    movie (n_shared 0, similarity and shared means null)."""
    means = user_means(ratings).select("user_id", F.col("mean_rating").alias("mean"))
    pairs = user_pairs(means, carry=["mean"])
    sims = pearson_similarity(ratings, block_size=block_size).drop("mean_a", "mean_b")
    return pairs.join(sims, ["user_a", "user_b"], "left").select(
        "user_a",
        "user_b",
        F.coalesce(F.col("n_shared"), F.lit(0).cast("long")).alias("n_shared"),
        "similarity",
        "shared_mean_a",
        "shared_mean_b",
        "mean_a",
        "mean_b",
    )


def pearson_similarity_dense(vectors: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Similarity from position-aligned rating vectors ``(user_id, ratings
    array<double>)`` with nulls for gaps. Position i of one vector pairs
    with position i of another, so vectors of unequal length pair up to the
    shorter one; overall means use every rated position of the vector."""
    by = by or []
    cells = vectors.select(*by, "user_id", F.posexplode("ratings").alias("position", "rating")).where(
        F.col("rating").isNotNull()
    )
    return pearson_similarity(cells, by=by, item="position")

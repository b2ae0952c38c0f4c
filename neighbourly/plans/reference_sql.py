"""Reference SQL (DuckDB dialect) stating what several jobs return, over
the input tables registered as views under their names. The tests compare
the Spark jobs with these.

The statements are written for clarity, not speed: they restate each
definition directly (a plain self-join for co-ratings, window functions for
ranks). Numbers are reproduced exactly by following the same arithmetic as
the jobs: similarities from sums, three-decimal rounding of the shortest
decimal form of a double, integer thousandths as weights and the
mean-centred terms added in neighbour-rank order.
"""

from __future__ import annotations


def _round3(expr: str) -> str:
    """Three decimals, halves away from zero, on the shortest decimal text
    of the double (DuckDB's own round differs on halfway cases)."""
    return f"round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), 3)::DOUBLE"


# Rating text to a number: quotes deleted, white space trimmed, decimal
# comma read as a point; only optional sign, digits and optional fraction.
_CLEAN = (
    "CASE WHEN regexp_full_match({n}, '[+-]?[0-9]+([.][0-9]+)?') "
    "AND isfinite(TRY_CAST({n} AS DOUBLE)) THEN TRY_CAST({n} AS DOUBLE) END"
)
_NORMAL = "replace(regexp_replace(replace({t}, '\"', ''), '^\\s+|\\s+$', '', 'g'), ',', '.')"


def clean_rating_sql(text: str) -> str:
    return _CLEAN.format(n=_NORMAL.format(t=text))


# Catalogue order of movie ids, as ORDER BY terms: ids of ASCII digits
# first by numeric value (then as text), every other id after, as text.
def item_order_sql(item: str, direction: str = "ASC") -> str:
    digits = f"regexp_full_match({item}, '[0-9]+')"
    stripped = f"ltrim({item}, '0')"
    return ", ".join(
        [
            f"CASE WHEN {digits} THEN 0 ELSE 1 END {direction}",
            f"CASE WHEN {digits} THEN length({stripped}) END {direction}",
            f"CASE WHEN {digits} THEN {stripped} END {direction}",
            f"{item} {direction}",
        ]
    )


FEED_EVENTS = "events AS (SELECT DISTINCT ON (event_id) * FROM rating_events)"

FEED_CHECKED = f"""checked AS (
  SELECT *,
    {clean_rating_sql('rating_text')} AS rating,
    CASE WHEN user_id IS NULL THEN 'no_user'
         WHEN item_label IS NULL THEN 'no_label'
         WHEN strpos(item_label, ':') = 0 THEN 'no_item_id'
         WHEN {clean_rating_sql('rating_text')} IS NULL THEN 'bad_rating' END AS reason
  FROM events)"""

# R: the latest valid rating of each (user, movie).
CURRENT_RATINGS = f"""{FEED_EVENTS},
{FEED_CHECKED},
valid AS (
  SELECT user_id,
    split_part(item_label, ':', 1) AS item_id,
    regexp_replace(substr(item_label, strpos(item_label, ':') + 1), '^\\s+|\\s+$', '', 'g') AS title,
    rating, rated_at, event_id
  FROM checked WHERE reason IS NULL),
r_full AS (
  SELECT user_id, item_id, title, rating, rated_at, event_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, event_id DESC) AS _n
    FROM valid) WHERE _n = 1),
r AS (SELECT user_id, item_id, rating FROM r_full)"""

MEANS = "means AS (SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM r GROUP BY user_id)"

SIMILARITIES = f"""{MEANS},
co AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b, a.rating AS x, b.rating AS y
  FROM r a JOIN r b ON a.item_id = b.item_id AND a.user_id < b.user_id),
sums AS (
  SELECT user_a, user_b, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx,
    sum(y * y) AS syy, sum(x * y) AS sxy, min(x) AS mnx, max(x) AS mxx, min(y) AS mny, max(y) AS mxy
  FROM co GROUP BY user_a, user_b),
sims AS (
  SELECT s.user_a, s.user_b, s.n AS n_shared,
    CASE WHEN mnx < mxx AND mny < mxy AND n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0
      THEN {_round3('least(1.0, greatest(-1.0, (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy))))')}
    END AS similarity,
    {_round3('sx / n')} AS shared_mean_a,
    {_round3('sy / n')} AS shared_mean_b,
    ma.mean_rating AS mean_a, mb.mean_rating AS mean_b
  FROM sums s JOIN means ma ON ma.user_id = s.user_a JOIN means mb ON mb.user_id = s.user_b)"""

EDGES = """edges AS (
  SELECT user_a AS user_id, user_b AS neighbour_id, n_shared, similarity,
    shared_mean_b AS neighbour_shared_mean, mean_b AS neighbour_mean FROM sims
  UNION ALL
  SELECT user_b, user_a, n_shared, similarity, shared_mean_a, mean_a FROM sims)"""

TOP_FIVE = """top AS (
  SELECT user_id, CAST(rank AS INTEGER) AS rank, neighbour_id, n_shared, similarity,
    neighbour_shared_mean, neighbour_mean FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, neighbour_id ASC) AS rank
    FROM edges WHERE similarity IS NOT NULL) WHERE rank <= 5)"""

TOP_NEIGHBOURS = f"""{EDGES},
{TOP_FIVE}"""

EVIDENCE = """evidence AS (
  SELECT t.user_id, r.item_id, t.neighbour_id, t.rank, t.similarity, r.rating, t.neighbour_mean,
    m.mean_rating AS user_mean, CAST(round(t.similarity * 1000) AS BIGINT) AS w
  FROM top t JOIN r ON r.user_id = t.neighbour_id JOIN means m ON m.user_id = t.user_id)"""

PREDICTIONS = """predictions AS (
  SELECT user_id, item_id, count(*) AS n_evidence,
    CASE WHEN sum(w) <> 0 THEN sum(w * rating) / sum(w) END AS weighted,
    CASE WHEN sum(w) <> 0 THEN max(user_mean)
      + list_reduce(list(w * (rating - neighbour_mean) ORDER BY rank), lambda a, x: a + x) / sum(w) END AS centered
  FROM evidence GROUP BY user_id, item_id)"""

PREDICTION_CHAIN = f"{SIMILARITIES},\n{TOP_NEIGHBOURS},\n{EVIDENCE},\n{PREDICTIONS}"


def _ranked(method: str, titles: bool) -> str:
    title_col = "t.title, " if titles else ""
    title_join = "LEFT JOIN (SELECT item_id, min(title) AS title FROM r_full GROUP BY item_id) t USING (item_id)" if titles else ""
    return f"""SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, {title_col}{_round3(method)} AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {method} DESC, {item_order_sql('item_id', 'DESC')}) AS rank
  FROM predictions WHERE {method} IS NOT NULL) p {title_join}
WHERE rank <= 3"""


# -- feed ---------------------------------------------------------------------

FEED_DEDUPED = f"""WITH {FEED_EVENTS}
SELECT event_id, user_id, item_label, rating_text, rated_at, received_at, channel FROM events"""

FEED_CLEANED_RATINGS = f"""WITH {FEED_EVENTS}
SELECT event_id, rating_text, {clean_rating_sql('rating_text')} AS rating FROM events"""

FEED_REJECTED_ROWS = f"""WITH {FEED_EVENTS},
{FEED_CHECKED}
SELECT event_id, user_id, item_label, rating_text, received_at, reason FROM checked WHERE reason IS NOT NULL"""

FEED_CURRENT_RATINGS = f"""WITH {CURRENT_RATINGS}
SELECT user_id, item_id, title, rating, rated_at, event_id FROM r_full"""

# -- aggregates -----------------------------------------------------------------

USER_MEAN_RATINGS = f"""WITH {CURRENT_RATINGS},
{MEANS}
SELECT user_id, n_ratings, mean_rating FROM means"""

ITEM_RATING_SUMMARY = f"""WITH {CURRENT_RATINGS}
SELECT item_id, min(title) AS title, count(*) AS n_ratings, avg(rating) AS mean_rating,
  min(rating) AS min_rating, max(rating) AS max_rating
FROM r_full GROUP BY item_id"""

# -- similarity and neighbours ------------------------------------------------------

USER_PAIR_SIMILARITIES = f"""WITH {CURRENT_RATINGS},
{SIMILARITIES}
SELECT user_a, user_b, n_shared, similarity, shared_mean_a, shared_mean_b, mean_a, mean_b FROM sims"""

NEAREST_NEIGHBOURS = f"""WITH {CURRENT_RATINGS},
{SIMILARITIES},
{TOP_NEIGHBOURS}
SELECT * FROM top"""

# -- predictions and recommendations ---------------------------------------------------

WEIGHTED_PREDICTIONS = f"""WITH {CURRENT_RATINGS},
{PREDICTION_CHAIN}
SELECT user_id, item_id, n_evidence, weighted AS prediction FROM predictions"""

MEAN_CENTRED_PREDICTIONS = f"""WITH {CURRENT_RATINGS},
{PREDICTION_CHAIN}
SELECT user_id, item_id, n_evidence, centered AS prediction FROM predictions"""

TOP_THREE_WEIGHTED = f"""WITH {CURRENT_RATINGS},
{PREDICTION_CHAIN}
{_ranked('weighted', titles=True)}"""

TOP_THREE_MEAN_CENTRED = f"""WITH {CURRENT_RATINGS},
{PREDICTION_CHAIN}
{_ranked('centered', titles=True)}"""

# -- evaluation -----------------------------------------------------------------------

USER_FOLDS = f"""WITH {CURRENT_RATINGS},
users AS (SELECT DISTINCT user_id FROM r),
own AS (SELECT user_id, CAST(CAST('0x' || substr(md5('1:' || user_id), 1, 8) AS UBIGINT) % 5 AS INTEGER) AS own FROM users)
SELECT CAST(f.fold AS INTEGER) AS fold, user_id, f.fold = own AS is_test
FROM own CROSS JOIN (SELECT range AS fold FROM range(5)) f"""

LAST_TEN_HELD_OUT = f"""WITH {CURRENT_RATINGS},
placed AS (
  SELECT user_id, item_id, rating,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY {item_order_sql('item_id')}) AS INTEGER) AS position,
    count(*) OVER (PARTITION BY user_id) AS c
  FROM r)
SELECT user_id, item_id, rating, position, position > greatest(c - 10, 0) AS held_out FROM placed"""

# -- purchase-derived ratings ---------------------------------------------------------

PURCHASE_RATINGS = """r AS (
  SELECT CAST(o_custkey AS VARCHAR) AS user_id,
    CAST(trunc(o_custkey / 25) * 100 + (l_partkey % 100) AS BIGINT)::VARCHAR AS item_id,
    CAST(ceil(max(l_quantity) / 5) AS DOUBLE) / 2 AS rating
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey
  WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity IS NOT NULL
  GROUP BY 1, 2)"""

PURCHASE_DERIVED_RATINGS = f"""WITH {PURCHASE_RATINGS}
SELECT * FROM r"""

PURCHASE_TOP_THREE = f"""WITH {PURCHASE_RATINGS},
{PREDICTION_CHAIN}
{_ranked('centered', titles=False)}"""


def _held_out_sql(order: str, training: str) -> str:
    return f"""WITH {CURRENT_RATINGS},
placed AS (
  SELECT user_id, item_id, rating,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY {order}) AS INTEGER) AS position,
    count(*) OVER (PARTITION BY user_id) AS c
  FROM r_full)
SELECT user_id, item_id, rating, position, position > {training} AS held_out FROM placed"""


MOST_RECENT_TEN_HELD_OUT = _held_out_sql(f"rated_at ASC, {item_order_sql('item_id')}", "greatest(c - 10, 0)")

TWO_THIRDS_KEPT = _held_out_sql(item_order_sql("item_id"), "greatest(c - 10, CAST(floor(2 * c / 3) AS BIGINT))")

FOLD_TRAINING_RATINGS = f"""WITH {CURRENT_RATINGS},
own AS (SELECT DISTINCT user_id, CAST(CAST('0x' || substr(md5('1:' || user_id), 1, 8) AS UBIGINT) % 5 AS INTEGER) AS own FROM r),
placed AS (
  SELECT user_id, item_id, rating,
    row_number() OVER (PARTITION BY user_id ORDER BY {item_order_sql('item_id')}) AS position,
    count(*) OVER (PARTITION BY user_id) AS c
  FROM r)
SELECT CAST(f.fold AS INTEGER) AS fold, p.user_id, p.item_id, p.rating
FROM placed p JOIN own USING (user_id) CROSS JOIN (SELECT range AS fold FROM range(5)) f
WHERE own.own <> f.fold OR p.position <= greatest(p.c - 10, 0)"""

DIRECTED_EDGES = f"""WITH {CURRENT_RATINGS},
{SIMILARITIES},
{EDGES}
SELECT user_id, neighbour_id, n_shared, similarity, neighbour_shared_mean, neighbour_mean FROM edges"""

REQUESTED_PREDICTIONS = f"""WITH {CURRENT_RATINGS},
{PREDICTION_CHAIN}
SELECT q.request_id, q.user_id, q.item_id, p.weighted, p.centered
FROM rating_requests q LEFT JOIN predictions p ON p.user_id = q.user_id AND p.item_id = q.item_id"""

TOP_THREE_UNRATED = f"""WITH {CURRENT_RATINGS},
{PREDICTION_CHAIN.replace("FROM evidence GROUP BY user_id, item_id)", "FROM evidence e WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = e.user_id AND r.item_id = e.item_id) GROUP BY user_id, item_id)")}
{_ranked('centered', titles=True)}"""

PAIR_WORK_PER_ITEM = f"""WITH {CURRENT_RATINGS},
counts AS (SELECT item_id, count(*) AS n_raters FROM r GROUP BY item_id),
pairs AS (SELECT item_id, n_raters, n_raters * (n_raters - 1) // 2 AS n_pairs FROM counts),
total AS (SELECT sum(n_pairs) AS t FROM pairs)
SELECT item_id, n_raters, n_pairs, CASE WHEN t > 0 THEN n_pairs / t ELSE 0.0 END AS pair_share FROM pairs, total"""

MUTUAL_TOP_FIVE = f"""WITH {CURRENT_RATINGS},
{SIMILARITIES},
{TOP_NEIGHBOURS}
SELECT a.user_id AS user_a, a.neighbour_id AS user_b, a.similarity, a.rank AS rank_a, b.rank AS rank_b
FROM top a JOIN top b ON a.neighbour_id = b.user_id AND b.neighbour_id = a.user_id
WHERE a.user_id < a.neighbour_id"""

SHARED_RATINGS = f"""WITH {CURRENT_RATINGS}
SELECT a.user_id AS user_a, b.user_id AS user_b, a.item_id, a.rating AS rating_a, b.rating AS rating_b
FROM r a JOIN r b ON a.item_id = b.item_id AND a.user_id < b.user_id"""

ALL_USER_PAIRS = f"""WITH {CURRENT_RATINGS},
u AS (SELECT DISTINCT user_id FROM r)
SELECT a.user_id AS user_a, b.user_id AS user_b FROM u a JOIN u b ON a.user_id < b.user_id"""


ALL_PAIR_SIMILARITIES = f"""WITH {CURRENT_RATINGS},
{SIMILARITIES},
u AS (SELECT user_id, mean_rating FROM means)
SELECT a.user_id AS user_a, b.user_id AS user_b, coalesce(s.n_shared, 0) AS n_shared, s.similarity,
  s.shared_mean_a, s.shared_mean_b, a.mean_rating AS mean_a, b.mean_rating AS mean_b
FROM u a JOIN u b ON a.user_id < b.user_id
LEFT JOIN sims s ON s.user_a = a.user_id AND s.user_b = b.user_id"""

SIMILARITY_TENTHS = f"""WITH {CURRENT_RATINGS},
{SIMILARITIES}
SELECT CASE WHEN similarity IS NOT NULL THEN CAST(least(floor(CAST(similarity AS DECIMAL(6, 3)) * 10), 9) / 10 AS DOUBLE) END AS bucket,
  count(*) AS n_pairs, count(*) FILTER (WHERE n_shared <= 2) AS n_small
FROM sims GROUP BY 1"""

USERS_WITHOUT_NEIGHBOURS = f"""WITH {CURRENT_RATINGS},
{SIMILARITIES},
{TOP_NEIGHBOURS}
SELECT m.user_id, m.n_ratings,
  CASE WHEN EXISTS (SELECT 1 FROM edges e WHERE e.user_id = m.user_id) THEN 'undefined' ELSE 'no_overlap' END AS reason
FROM means m WHERE NOT EXISTS (SELECT 1 FROM top t WHERE t.user_id = m.user_id)"""

TOP_NEIGHBOURS_FIVE_SHARED = f"""WITH {CURRENT_RATINGS},
{SIMILARITIES},
{EDGES.replace("FROM sims", "FROM sims WHERE n_shared >= 5")},
{TOP_FIVE}
SELECT * FROM top"""


# Cross-validation restated fold by fold: the same chain as above, with the
# fold as an extra key, over each fold's training rows only.
FOLD_REFIT = f"""WITH {CURRENT_RATINGS},
own AS (SELECT DISTINCT user_id, CAST(CAST('0x' || substr(md5('1:' || user_id), 1, 8) AS UBIGINT) % 5 AS INTEGER) AS own FROM r),
placed AS (
  SELECT user_id, item_id, rating,
    row_number() OVER (PARTITION BY user_id ORDER BY {item_order_sql('item_id')}) AS position,
    count(*) OVER (PARTITION BY user_id) AS c
  FROM r),
flagged AS (SELECT p.*, o.own, p.position > greatest(p.c - 10, 0) AS held_out FROM placed p JOIN own o USING (user_id)),
train AS (
  SELECT f.fold, user_id, item_id, rating FROM flagged CROSS JOIN (SELECT CAST(range AS INTEGER) AS fold FROM range(5)) f
  WHERE own <> f.fold OR NOT held_out),
requests AS (SELECT own AS fold, user_id, item_id, rating FROM flagged WHERE held_out),
fmeans AS (SELECT fold, user_id, avg(rating) AS mean_rating FROM train GROUP BY fold, user_id),
fco AS (
  SELECT a.fold, a.user_id AS user_a, b.user_id AS user_b, a.rating AS x, b.rating AS y
  FROM train a JOIN train b ON a.fold = b.fold AND a.item_id = b.item_id AND a.user_id < b.user_id),
fsums AS (
  SELECT fold, user_a, user_b, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx,
    sum(y * y) AS syy, sum(x * y) AS sxy, min(x) AS mnx, max(x) AS mxx, min(y) AS mny, max(y) AS mxy
  FROM fco GROUP BY fold, user_a, user_b),
fsims AS (
  SELECT s.fold, s.user_a, s.user_b,
    CASE WHEN mnx < mxx AND mny < mxy AND n * sxx - sx * sx > 0 AND n * syy - sy * sy > 0
      THEN {_round3('least(1.0, greatest(-1.0, (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy))))')}
    END AS similarity,
    ma.mean_rating AS mean_a, mb.mean_rating AS mean_b
  FROM fsums s JOIN fmeans ma ON ma.fold = s.fold AND ma.user_id = s.user_a
  JOIN fmeans mb ON mb.fold = s.fold AND mb.user_id = s.user_b),
fedges AS (
  SELECT fold, user_a AS user_id, user_b AS neighbour_id, similarity, mean_b AS neighbour_mean FROM fsims
  UNION ALL SELECT fold, user_b, user_a, similarity, mean_a FROM fsims),
ftop AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fold, user_id ORDER BY similarity DESC, neighbour_id ASC) AS rank
    FROM fedges WHERE similarity IS NOT NULL) WHERE rank <= 5),
fevidence AS (
  SELECT q.fold, q.user_id, q.item_id, t.rank, tr.rating, t.neighbour_mean, m.mean_rating AS user_mean,
    CAST(round(t.similarity * 1000) AS BIGINT) AS w
  FROM requests q JOIN ftop t ON t.fold = q.fold AND t.user_id = q.user_id
  JOIN train tr ON tr.fold = q.fold AND tr.user_id = t.neighbour_id AND tr.item_id = q.item_id
  JOIN fmeans m ON m.fold = q.fold AND m.user_id = q.user_id),
fpred AS (
  SELECT fold, user_id, item_id,
    CASE WHEN sum(w) <> 0 THEN max(user_mean)
      + list_reduce(list(w * (rating - neighbour_mean) ORDER BY rank), lambda a, x: a + x) / sum(w) END AS prediction
  FROM fevidence GROUP BY fold, user_id, item_id),
user_errors AS (
  SELECT q.fold, q.user_id, count(*) AS n_requested, count(p.prediction) AS n_predicted,
    sqrt(coalesce(sum((q.rating - p.prediction) * (q.rating - p.prediction)), 0) / count(*)) AS rmse
  FROM requests q LEFT JOIN fpred p USING (fold, user_id, item_id) GROUP BY q.fold, q.user_id),
fold_error AS (SELECT fold, count(*) AS n_users, avg(rmse) AS error FROM user_errors GROUP BY fold)"""

REFITTED_USER_ERRORS = f"""{FOLD_REFIT}
SELECT fold, user_id, n_requested, n_predicted, rmse FROM user_errors"""

REFITTED_FOLD_ERRORS = f"""{FOLD_REFIT}
SELECT fold, n_users, error FROM fold_error"""

CROSS_VALIDATED_ERROR = f"""{FOLD_REFIT}
SELECT CAST(count(*) AS INTEGER) AS n_folds, avg(error) AS error FROM fold_error"""



def _ranked_all(method: str, limit: str) -> str:
    return f"""SELECT user_id, '{method}' AS method, CAST(rank AS INTEGER) AS rank, item_id, t.title,
  {_round3(method)} AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {method} DESC, {item_order_sql('item_id', 'DESC')}) AS rank
  FROM predictions WHERE {method} IS NOT NULL) p
LEFT JOIN (SELECT item_id, min(title) AS title FROM r_full GROUP BY item_id) t USING (item_id)
{limit}"""


FULL_RANKED_LISTS = f"""WITH {CURRENT_RATINGS},
{PREDICTION_CHAIN}
{_ranked_all('weighted', '')}
UNION ALL
{_ranked_all('centered', '')}"""

FOCUS_NEIGHBOURS = f"""WITH {CURRENT_RATINGS},
{SIMILARITIES},
{TOP_NEIGHBOURS}
SELECT user_id, rank, neighbour_id, similarity, neighbour_shared_mean, neighbour_mean FROM top
WHERE user_id IN (SELECT user_id FROM focus_users)"""

FOCUS_TOP_THREE = f"""WITH {CURRENT_RATINGS},
{PREDICTION_CHAIN},
lists AS (
  {_ranked_all('weighted', 'WHERE rank <= 3')}
  UNION ALL
  {_ranked_all('centered', 'WHERE rank <= 3')})
SELECT * FROM lists WHERE user_id IN (SELECT user_id FROM focus_users)"""

TOP_THREE_REACH = f"""WITH {CURRENT_RATINGS},
{PREDICTION_CHAIN},
lists AS (
  {_ranked_all('weighted', 'WHERE rank <= 3')}
  UNION ALL
  {_ranked_all('centered', 'WHERE rank <= 3')}),
totals AS (SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items FROM r),
methods AS (SELECT * FROM (VALUES ('weighted'), ('centered')) m(method)),
reach AS (SELECT method, count(DISTINCT user_id) AS n_served, count(DISTINCT item_id) AS n_recommended FROM lists GROUP BY method)
SELECT m.method, t.n_users, coalesce(x.n_served, 0) AS n_served, t.n_items, coalesce(x.n_recommended, 0) AS n_recommended,
  CASE WHEN t.n_items > 0 THEN coalesce(x.n_recommended, 0) / t.n_items END AS item_share
FROM methods m CROSS JOIN totals t LEFT JOIN reach x USING (method)"""

SURVEY_FILE_VERSIONS = """WITH versions AS (
  SELECT sheet_id, cohort_id, layout,
    CAST(row_number() OVER (PARTITION BY cohort_id, layout ORDER BY uploaded_at DESC, sheet_id DESC) AS INTEGER) AS version
  FROM sheets),
keyed AS (SELECT l.sheet_id, s.cohort_id, s.layout, l.line_no, l.line FROM sheet_lines l JOIN sheets s USING (sheet_id)),
sizes AS (SELECT sheet_id, count(*) AS n FROM sheet_lines GROUP BY sheet_id),
same AS (
  SELECT a.sheet_id AS sheet_a, b.sheet_id AS sheet_b, count(*) AS n_same
  FROM keyed a JOIN keyed b ON a.cohort_id = b.cohort_id AND a.layout = b.layout
    AND a.line_no = b.line_no AND a.line = b.line AND a.sheet_id <> b.sheet_id
  GROUP BY 1, 2),
identical AS (
  SELECT sheet_a AS sheet_id, min(sheet_b) AS identical_to
  FROM same JOIN sizes sa ON sa.sheet_id = sheet_a JOIN sizes sb ON sb.sheet_id = sheet_b
  WHERE n_same = sa.n AND sa.n = sb.n GROUP BY 1)
SELECT v.sheet_id, v.cohort_id, v.layout, v.version, i.identical_to
FROM versions v LEFT JOIN identical i USING (sheet_id)"""


ORACLES: dict[str, str] = {
    "dedupe_feed": FEED_DEDUPED,
    "clean_ratings": FEED_CLEANED_RATINGS,
    "feed_quarantine": FEED_REJECTED_ROWS,
    "ingest_rating_feed": FEED_CURRENT_RATINGS,
    "user_means": USER_MEAN_RATINGS,
    "item_rating_stats": ITEM_RATING_SUMMARY,
    "pearson_similarity": USER_PAIR_SIMILARITIES,
    "top_neighbours": NEAREST_NEIGHBOURS,
    "predict_weighted": WEIGHTED_PREDICTIONS,
    "predict_mean_centered": MEAN_CENTRED_PREDICTIONS,
    "recommend_weighted": TOP_THREE_WEIGHTED,
    "recommend_mean_centered": TOP_THREE_MEAN_CENTRED,
    "kfold_splits": USER_FOLDS,
    "holdout_split": LAST_TEN_HELD_OUT,
    "holdout_split_by_time": MOST_RECENT_TEN_HELD_OUT,
    "holdout_split_two_thirds": TWO_THIRDS_KEPT,
    "training_set": FOLD_TRAINING_RATINGS,
    "neighbour_edges": DIRECTED_EDGES,
    "predict_requests": REQUESTED_PREDICTIONS,
    "recommend_unrated": TOP_THREE_UNRATED,
    "co_rating_load": PAIR_WORK_PER_ITEM,
    "mutual_neighbours": MUTUAL_TOP_FIVE,
    "co_ratings": SHARED_RATINGS,
    "user_pairs": ALL_USER_PAIRS,
    "pearson_similarity_all_pairs": ALL_PAIR_SIMILARITIES,
    "similarity_histogram": SIMILARITY_TENTHS,
    "cold_start_users": USERS_WITHOUT_NEIGHBOURS,
    "top_neighbours_min_overlap": TOP_NEIGHBOURS_FIVE_SHARED,
    "user_rmse": REFITTED_USER_ERRORS,
    "fold_errors": REFITTED_FOLD_ERRORS,
    "cross_validate": CROSS_VALIDATED_ERROR,
    "rank_all_predictions": FULL_RANKED_LISTS,
    "focus_user_neighbours": FOCUS_NEIGHBOURS,
    "focus_user_recommendations": FOCUS_TOP_THREE,
    "recommendation_coverage": TOP_THREE_REACH,
    "survey_file_versions": SURVEY_FILE_VERSIONS,
}

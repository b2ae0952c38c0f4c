"""Cases that are easy to get wrong, with expected values worked out by hand."""

from __future__ import annotations

import pytest

from neighbourly.operators import approx, neighbours
from neighbourly.operators.model import FittedNeighbourhoodModel
from neighbourly.sources import surveys
from neighbourly.sources.tables import job_folder

SHEETS = "sheet_id long, cohort_id long, layout string, file_name string"
LINES = "line_id long, sheet_id long, line_no int, line string"


def _files(spark, layouts, lines):
    sheets = spark.createDataFrame([(i, 1, layout, f"{i}.csv") for i, layout in layouts.items()], SHEETS)
    rows = [(n, sheet, no, line) for n, (sheet, no, line) in enumerate(lines)]
    return sheets, spark.createDataFrame(rows, LINES)


def test_very_long_quoted_cell(spark):
    text = "x" * 200_000 + '""' * 20_000
    cells = spark.createDataFrame([(f'1,"{text}",3',)], "line string").select(surveys.split_cells(surveys.F.col("line")).alias("c")).first().c
    assert cells == ["1", "x" * 200_000 + '"' * 20_000, "3"]


def test_header_problems_and_no_file_is_dropped(spark):
    layouts = {1: "user_rows", 2: "user_rows", 3: "item_rows", 4: "user_rows", 5: "item_rows", 6: "user_rows"}
    sheets, lines = _files(
        spark, layouts,
        [(1, 0, "7,1: One (2000)"), (1, 1, "u1,4"), (2, 0, "u1,4,5"), (3, 0, "1: One (2000),4"), (4, 0, "userId,, "), (5, 0, "corner,u1"), (5, 1, "1: One (2000),3"), (6, 0, "\r")],
    )
    assert {r.sheet_id: r.reason for r in surveys.header_problems(sheets, lines).collect()} == {2: "data_first", 3: "data_first", 4: "no_header", 6: "no_lines"}
    got = {(r.sheet_id, r.user_id, r.item_id, r.rating) for r in surveys.observed_ratings(sheets, lines).collect()}
    assert {(1, "u1", "1", 4.0), (5, "u1", "1", 3.0)} <= got


def test_labels_of_files_without_data_lines(spark):
    sheets, lines = _files(spark, {1: "user_rows", 2: "item_rows"}, [(1, 0, "User,1: One (2000)"), (2, 0, ","), (2, 1, "2: Two (2001)")])
    assert {r.label for r in surveys.survey_labels(sheets, lines).collect()} == {"1: One (2000)", "2: Two (2001)"}


def test_undefined_similarities_have_their_own_bucket(spark):
    rows = spark.createDataFrame([(None, 3), (1.0, 2), (0.95, 3), (-0.25, 3)], "similarity double, n_shared long")
    assert {r.bucket: (r.n_pairs, r.n_small) for r in neighbours.similarity_histogram(rows).collect()} == {None: (1, 0), 0.9: (2, 1), -0.3: (1, 0)}


def test_rater_estimates_of_small_and_large_movies(spark):
    rows = spark.range(60_000).selectExpr("cast(id as string) user_id", "case when id < 500 then cast(id % 100 as string) else 'hit' end item_id")
    for r in approx.approx_item_raters(rows).collect():
        assert abs(r.n_raters - (59_500 if r.item_id == "hit" else 5)) <= (0.05 * 59_500 if r.item_id == "hit" else 0)


def test_fitted_model_names_its_neighbourhood_size():
    with pytest.raises(TypeError):
        FittedNeighbourhoodModel(ratings=None, means=None, neighbours=None)


def test_job_folders_of_remote_inputs_do_not_depend_on_the_working_folder(spark, tmp_path, monkeypatch):
    first = job_folder(spark, "job", "s3a://bucket/ratings")
    monkeypatch.chdir(tmp_path)
    assert job_folder(spark, "job", "s3a://bucket/ratings") == first

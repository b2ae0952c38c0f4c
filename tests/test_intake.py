"""Survey files are taken in once, and bad ones never hide good ones."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from neighbourly.plans import intake_jobs, survey_jobs
from neighbourly.sources.tables import VersionedTable, read_table

FILES = "{key} long, cohort_id long, layout string, file_name string, uploaded_at timestamp"
LINES = "line_id long, {key} long, line_no int, line string"


def _tables(spark, sheets, uploads):
    """Made-up files: (id, cohort, layout, day, text)."""
    tables = {}
    for source, rows in (("sheets", sheets), ("uploads", uploads)):
        lines_name, key = intake_jobs.SOURCES[source]
        files = [(i, cohort, layout, f"f{i}.csv", dt.datetime(2016, 1, day)) for i, cohort, layout, day, _ in rows]
        lines = [(i * 100 + n, i, n, line) for i, *_, text in rows for n, line in enumerate(text.split("\n"))]
        tables[source] = spark.createDataFrame(files, FILES.format(key=key))
        tables[lines_name] = spark.createDataFrame(lines, LINES.format(key=key))
    return intake_jobs.all_files(tables)


def _rows(df):
    return {(r.cohort_id, r.user_id, r.item_id, r.rating, r.source, r.file_id) for r in df.collect()}


def test_held_back_files_hide_nothing_and_loading_repeats(spark):
    good = "userId,1: One,2: Two\na,4,\nb,\"3,5\",2"
    sheets = [(1, 1, "user_rows", 2, good), (2, 2, "item_rows", 2, ",a,b\n1: One,5,1"), (3, 3, "user_rows", 2, good)]
    no_header = [(1, 1, "user_rows", 9, "a,4,3\nb,2,1")]  # newer, but starts with data
    folder = tempfile.mkdtemp()
    first = _rows(intake_jobs.take_in(spark, folder, *_tables(spark, sheets, no_header)))
    of_good = lambda cohort, file_id: {(cohort, "a", "1", 4.0, "sheets", file_id), (cohort, "b", "1", 3.5, "sheets", file_id), (cohort, "b", "2", 2.0, "sheets", file_id)}
    cohort_two = {(2, "a", "1", 5.0, "sheets", 2), (2, "b", "1", 1.0, "sheets", 2)}
    assert first == of_good(1, 1) | cohort_two | of_good(3, 3)
    record = VersionedTable(spark, os.path.join(folder, "files"))
    assert {(r.source, r.file_id, r.reason) for r in record.read().collect() if r.reason} == {("uploads", 1, "data_first")}

    versions = VersionedTable(spark, os.path.join(folder, "ratings")).versions()
    assert _rows(intake_jobs.take_in(spark, folder, *_tables(spark, sheets, no_header))) == first
    assert VersionedTable(spark, os.path.join(folder, "ratings")).versions() == versions

    more = [*no_header, (2, 3, "user_rows", 2, "userId,1: One\nz,1"), (4, 2, "user_rows", 1, "User,9: Nine\na,2")]
    later = _rows(intake_jobs.take_in(spark, folder, *_tables(spark, sheets, more)))
    assert later == of_good(1, 1) | {(2, "a", "9", 2.0, "uploads", 4), (3, "z", "1", 1.0, "uploads", 2)}


def test_without_uploads_and_problems_the_ratings_are_the_current_ones(spark, small_dir):
    tables = {name: read_table(spark, small_dir, name) for name in ("sheets", "sheet_lines", "uploads", "upload_lines")}
    problems = survey_jobs.survey_header_problems(spark, small_dir).where("source = 'sheets'").select("cohort_id")
    tables["uploads"] = tables["uploads"].limit(0)
    taken = intake_jobs.take_in(spark, tempfile.mkdtemp(), *intake_jobs.all_files(tables)).join(problems, "cohort_id", "left_anti")
    current = survey_jobs.survey_current_ratings(spark, small_dir).join(problems, "cohort_id", "left_anti")
    columns = ["cohort_id", "user_id", "item_id", "title", "rating"]
    assert sorted(taken.select(*columns).collect()) == sorted(current.select(*columns).collect()) != []

"""Survey files and the rating feed: parsing, cleaning and current ratings,
on small made-up inputs with the hazards real files have."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from neighbourly.functions.columns import clean_rating, label_item_id, label_title
from neighbourly.sources import feed, surveys
from neighbourly.sources.tables import write_parquet

SHEETS_SCHEMA = "sheet_id bigint, cohort_id bigint, layout string, file_name string, uploaded_at timestamp"
LINES_SCHEMA = "line_id bigint, sheet_id bigint, line_no int, line string"
T0 = dt.datetime(2016, 3, 1, 12, 0, 0)


def _survey(spark, files):
    """files: list of (sheet_id, cohort_id, layout, [lines])."""
    sheets = spark.createDataFrame(
        [(s, c, lay, f"f{s}.csv", T0 + dt.timedelta(days=s)) for s, c, lay, _ in files], SHEETS_SCHEMA
    )
    rows = []
    for s, _, _, lines in files:
        for n, text in enumerate(lines):
            rows.append((s * 1000 + n, s, n, text))
    return sheets, spark.createDataFrame(rows, LINES_SCHEMA)


ITEM_ROWS_SAMPLE = [
    ",007,12,3\r",
    '5: Harbour Lights: Part II (1999),,"4,5",5\r',
    '40: Mr. Finch\'s Atlas Vol. 1 (2004),"3",,"0,5"',
]

USER_ROWS_SAMPLE = [
    'userId,5: Harbour Lights: Part II (1999),"40: Mr. Finch\'s Atlas Vol. 1 (2004)"',
    "007,,3",
    '12,"4,5"',
    "3,5,\"0,5\"",
    "",
]


def test_cell_text_to_numbers(spark):
    texts = ["4", '"4"', "4.0", '"4,5"', " 3.5 ", "", None, "NaN", "n/a", "?", "★★★★", "-1", "0", "10", "inf"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(clean_rating(F.col("t")).alias("v")).collect()]
    assert got == [4.0, 4.0, 4.0, 4.5, 3.5, None, None, None, None, None, None, -1.0, 0.0, 10.0, None]


def test_labels_split_at_the_first_colon(spark):
    df = spark.createDataFrame([("120: Some Title: The Sequel (1990)",), ("No Id Here",), (None,)], "l string")
    rows = df.select(label_item_id(F.col("l")).alias("i"), label_title(F.col("l")).alias("t")).collect()
    assert (rows[0].i, rows[0].t) == ("120", "Some Title: The Sequel (1990)")
    assert (rows[1].i, rows[1].t) == ("No Id Here", None)
    assert (rows[2].i, rows[2].t) == (None, None)


def test_item_rows_file_loads_with_ids_kept_verbatim(spark):
    sheets, lines = _survey(spark, [(1, 1, "item_rows", ITEM_ROWS_SAMPLE)])
    rows = surveys.read_item_matrix(sheets, lines).collect()
    assert len(rows) == 6
    assert sum(r.rating is None for r in rows) == 2
    assert "007" in {r.user_id for r in rows}
    got = {(r.user_id, r.item_id): r.rating for r in rows}
    assert got[("12", "5")] == 4.5 and got[("3", "40")] == 0.5 and got[("007", "40")] == 3.0
    titles = {r.item_id: r.title for r in rows}
    assert titles["5"] == "Harbour Lights: Part II (1999)"


def test_both_layouts_load_to_the_same_ratings(spark):
    sheets, lines = _survey(spark, [(1, 1, "item_rows", ITEM_ROWS_SAMPLE), (2, 1, "user_rows", USER_ROWS_SAMPLE)])
    cols = ["user_id", "item_id", "title", "rating"]
    a = surveys.read_item_matrix(sheets, lines).where("rating is not null").select(cols)
    b = surveys.read_user_matrix(sheets, lines).where("rating is not null").select(cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    check = surveys.survey_layout_check(sheets, lines)
    assert check.where("status <> 'only_user_rows' or user_rating is not null").count() == 0


def test_unpivot_pads_short_lines_and_ignores_extra_cells(spark):
    sheets, lines = _survey(spark, [(1, 1, "user_rows", ["User,a,b,c", "1,x", "2,x,y,z,extra", ""])])
    cells = surveys.unpivot_matrix(sheets, lines).orderBy("line_no", "col_no").collect()
    assert [(c.row_key, c.column_key, c.raw) for c in cells] == [
        ("1", "a", "x"), ("1", "b", ""), ("1", "c", ""),
        ("2", "a", "x"), ("2", "b", "y"), ("2", "c", "z"),
    ]


def test_quoted_cells_keep_commas_and_quotes(spark):
    header = 'userId,"7: A ""Quoted"", Title (2001)",8: Plain (1999)'
    sheets, lines = _survey(spark, [(1, 1, "user_rows", [header, '9,"4,5",2'])])
    rows = {r.item_id: (r.title, r.rating) for r in surveys.read_user_matrix(sheets, lines).collect()}
    assert rows["7"] == ('A "Quoted", Title (2001)', 4.5)
    assert rows["8"] == ("Plain (1999)", 2.0)


def test_repeated_upload_is_detected(spark):
    sheets, lines = _survey(
        spark,
        [(1, 1, "user_rows", USER_ROWS_SAMPLE), (2, 1, "user_rows", USER_ROWS_SAMPLE), (3, 1, "item_rows", ITEM_ROWS_SAMPLE)],
    )
    v = {r.sheet_id: (r.version, r.identical_to) for r in surveys.file_versions(sheets, lines).collect()}
    assert v[2] == (1, 1) and v[1] == (2, 2) and v[3] == (1, None)


FEED_SCHEMA = (
    "event_id bigint, user_id string, item_label string, rating_text string, "
    "rated_at timestamp, received_at timestamp, channel string"
)


def _feed(spark, rows):
    out = []
    for event_id, user, label, text, minutes in rows:
        at = T0 + dt.timedelta(minutes=minutes)
        out.append((event_id, user, label, text, at, at + dt.timedelta(seconds=5), "web"))
    return spark.createDataFrame(out, FEED_SCHEMA)


def test_feed_keeps_the_latest_valid_rating(spark):
    events = _feed(
        spark,
        [
            (1, "u", "10: Film (2000)", "3", 0),
            (1, "u", "10: Film (2000)", "3", 0),  # redelivered copy
            (2, "u", "10: Film (2000)", '"4,5"', 30),  # later re-rating wins
            (3, "u", "10: Film (2000)", "1", 10),  # older, arrives later
            (4, "u", "11:  Other (2001) ", "n/a", 0),  # unreadable rating
            (5, "u", None, "4", 0),
            (6, " u", "11: Other (2001)", "0", 0),  # a distinct user id
            (7, "v", "Title Without Id", "4", 0),
        ],
    )
    current = {(r.user_id, r.item_id): (r.rating, r.event_id) for r in feed.ingest_rating_feed(events).collect()}
    assert current == {("u", "10"): (4.5, 2), (" u", "11"): (0.0, 6)}
    quarantined = {r.event_id: r.reason for r in feed.feed_quarantine(events).collect()}
    assert quarantined == {4: "bad_rating", 5: "no_label", 7: "no_item_id"}
    assert feed.dedupe_feed(events).count() == 7


def test_csv_files_load_in_both_layouts(spark, tmp_path):
    from neighbourly.sources import csv_files

    item_file = tmp_path / "item" / "m.csv"
    user_file = tmp_path / "user" / "u.csv"
    item_file.parent.mkdir()
    user_file.parent.mkdir()
    item_file.write_bytes("\r\n".join(line.rstrip("\r") for line in ITEM_ROWS_SAMPLE).encode())
    user_file.write_text("\n".join(USER_ROWS_SAMPLE))
    items = csv_files.read_item_matrix(spark, str(item_file.parent))
    users = csv_files.read_user_matrix(spark, str(user_file.parent))
    rows = items.collect()
    assert len(rows) == 6 and sum(r.rating is None for r in rows) == 2
    assert "007" in {r.user_id for r in rows}
    cols = ["user_id", "item_id", "title", "rating"]
    a = items.where("rating is not null").select(cols)
    b = users.where("rating is not null").select(cols)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_valid_submissions_do_not_move_for_the_quarantine(spark):
    schema = "event_id long, user_id string, item_label string, rating_text string, rated_at timestamp, received_at timestamp, channel string"
    rows = [(i // 2, "u", "1: One", "4" if i > 5 else "bad", T0, T0, "web") for i in range(40)]
    found = feed.feed_quarantine(spark.createDataFrame(rows, schema))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Filter" in plan[plan.rindex("Exchange") :]
    assert sorted(r.event_id for r in found.collect()) == [0, 1, 2]


def test_written_tables_leave_no_shuffle_files(spark, tmp_path):
    def shuffle_files() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffle_files()
    write_parquet(spark.range(1000).groupBy(F.col("id") % 7).count(), str(tmp_path / "table"))
    until = time.time() + 10
    while shuffle_files() - before and time.time() < until:
        time.sleep(0.1)
    assert shuffle_files() <= before

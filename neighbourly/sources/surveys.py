"""Survey spreadsheets: wide CSV files stored one text line per row.

A file comes in one of two layouts. ``user_rows`` has a line per user and a
column per movie label; ``item_rows`` has a line per movie label and a column
per user id. Lines are split into cells with a quote-aware regular
expression, unpivoted against the file's header and cleaned, so a file of
any width becomes long (user, movie, rating) rows without a per-file schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neighbourly.functions.columns import clean_rating, label_item_id, label_title

# One CSV cell with the comma before it: a double-quoted cell, where ""
# stands for a quote, or any run of non-commas. The line gets a leading comma
# so that every cell has one; matching cells left to right is linear in the
# line length, and the possessive repeat keeps long quoted cells off the stack.
CELL_PATTERN = r',("(?:[^"]|"")*+"|[^,]*)'

USER_ROWS = "user_rows"
ITEM_ROWS = "item_rows"

MATRIX_COLUMNS = ["sheet_id", "line_no", "col_no", "user_id", "item_id", "title", "rating"]


def _unquote(cell: Column) -> Column:
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(cell)


def split_cells(line: Column) -> Column:
    """CSV cells of one line: a trailing carriage return is dropped, cells
    split at unquoted commas and unquoted ('""' inside quotes is a quote)."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), _without_cr(line)), F.lit(CELL_PATTERN), 1), _unquote)


def _without_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def parsed_lines(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Non-empty lines with their cells, file layout and cohort."""
    return (
        lines.where(_without_cr(F.col("line")) != "")
        .select("sheet_id", "line_no", split_cells(F.col("line")).alias("cells"))
        .join(sheets.select("sheet_id", "cohort_id", "layout"), "sheet_id")
    )


def headers(parsed: DataFrame) -> DataFrame:
    """The header of each file: its first non-empty line."""
    return parsed.groupBy("sheet_id").agg(
        F.min("line_no").alias("header_line"),
        F.min_by("cells", "line_no").alias("header"),
    )


def header_problems(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """(sheet_id, reason) of files without a usable header: ``no_lines`` when
    nothing but empty lines is there, ``data_first`` when the first line is
    already data (a movie label in the corner of ``item_rows``; ratings but no
    label in ``user_rows``), ``no_header`` when every cell after the first is
    blank. A caption may be a number and a corner cell may hold text."""
    first = headers(parsed_lines(sheets, lines))
    later = F.slice("header", 2, F.size("header"))
    rated = F.exists(later, lambda c: clean_rating(c).isNotNull()) & ~F.exists(later, lambda c: c.contains(":"))
    data_first = F.when(F.col("layout") == ITEM_ROWS, F.get("header", F.lit(0)).contains(":")).otherwise(rated)
    reason = (
        F.when(F.col("header").isNull(), "no_lines")
        .when(data_first, "data_first")
        .when(F.forall(later, lambda c: F.regexp_replace(c, r"\s+", "") == ""), "no_header")
    )
    return sheets.join(first, "sheet_id", "left").select("sheet_id", reason.alias("reason")).where("reason is not null")


def unpivot_matrix(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per data line and header column j >= 1: the line's first
    cell, the header cell and the raw cell text ('' past the line's end)."""
    parsed = parsed_lines(sheets, lines)
    head = headers(parsed)
    data = parsed.join(head, "sheet_id").where(F.col("line_no") > F.col("header_line"))
    cells = F.transform(
        F.slice(F.col("header"), 2, F.size(F.col("header")) - 1),
        lambda h, i: F.struct(
            (i + 1).cast("int").alias("col_no"),
            h.alias("column_key"),
            F.coalesce(F.get(F.col("cells"), i + 1), F.lit("")).alias("raw"),
        ),
    )
    return data.select(
        "sheet_id",
        "line_no",
        F.get(F.col("cells"), 0).alias("row_key"),
        F.inline(cells),
    ).select("sheet_id", "line_no", "col_no", "row_key", "column_key", "raw")


def read_matrix(sheets: DataFrame, lines: DataFrame, layout: str) -> DataFrame:
    """Long rows (user, movie, rating) of every file of one layout, unrated
    cells kept as null. The first non-empty line is the header, whatever it
    holds; :func:`header_problems` lists the files where it is none."""
    cells = unpivot_matrix(sheets.where(F.col("layout") == layout), lines)
    if layout == USER_ROWS:
        user, label = F.col("row_key"), F.col("column_key")
    else:
        user, label = F.col("column_key"), F.col("row_key")
    return cells.select(
        "sheet_id",
        "line_no",
        "col_no",
        user.alias("user_id"),
        label_item_id(label).alias("item_id"),
        label_title(label).alias("title"),
        clean_rating(F.col("raw")).alias("rating"),
    )


def read_user_matrix(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    return read_matrix(sheets, lines, USER_ROWS)


def read_item_matrix(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    return read_matrix(sheets, lines, ITEM_ROWS)


def observed_ratings(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Rated cells of every file of both layouts, with the layout."""
    both = read_user_matrix(sheets, lines).unionByName(read_item_matrix(sheets, lines))
    return (
        both.where(F.col("rating").isNotNull())
        .join(sheets.select("sheet_id", "layout"), "sheet_id")
        .select("sheet_id", "layout", "line_no", "col_no", "user_id", "item_id", "title", "rating")
    )


def survey_labels(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Every movie label in the files: header cells of ``user_rows`` files
    and first cells of ``item_rows`` data lines."""
    parsed = parsed_lines(sheets, lines)
    from_headers = headers(parsed.where(F.col("layout") == USER_ROWS)).select(
        F.explode(F.slice("header", 2, F.size("header"))).alias("label")
    )
    by_line = parsed.where(F.col("layout") == ITEM_ROWS)
    from_lines = by_line.join(headers(by_line).select("sheet_id", "header_line"), "sheet_id").where(
        F.col("line_no") > F.col("header_line")
    )
    return from_headers.unionByName(from_lines.select(F.get("cells", F.lit(0)).alias("label"))).distinct()


def file_versions(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: version (1 = latest of its cohort and layout by upload
    time, then sheet_id) and the smallest other file of the same cohort and
    layout with exactly the same lines, if any.

    Identity is checked exactly: lines of two files are joined on
    (line_no, text) and the files are identical when every line matched and
    the line counts agree.
    """
    order = Window.partitionBy("cohort_id", "layout").orderBy(F.desc("uploaded_at"), F.desc("sheet_id"))
    versions = sheets.withColumn("version", F.row_number().over(order))
    keyed = lines.join(sheets.select("sheet_id", "cohort_id", "layout"), "sheet_id")
    sizes = lines.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("n_lines"))
    a = keyed.select("cohort_id", "layout", "line_no", "line", F.col("sheet_id").alias("sheet_a"))
    b = keyed.select("cohort_id", "layout", "line_no", "line", F.col("sheet_id").alias("sheet_b"))
    matches = (
        a.join(b, ["cohort_id", "layout", "line_no", "line"])
        .where(F.col("sheet_a") != F.col("sheet_b"))
        .groupBy("sheet_a", "sheet_b")
        .agg(F.count(F.lit(1)).alias("n_same"))
    )
    size_a = sizes.select(F.col("sheet_id").alias("sheet_a"), F.col("n_lines").alias("n_a"))
    size_b = sizes.select(F.col("sheet_id").alias("sheet_b"), F.col("n_lines").alias("n_b"))
    identical = (
        matches.join(size_a, "sheet_a")
        .join(size_b, "sheet_b")
        .where((F.col("n_same") == F.col("n_a")) & (F.col("n_a") == F.col("n_b")))
        .groupBy(F.col("sheet_a").alias("sheet_id"))
        .agg(F.min("sheet_b").alias("identical_to"))
    )
    return versions.join(identical, "sheet_id", "left").select(
        "sheet_id", "cohort_id", "layout", F.col("version").cast("int").alias("version"), "identical_to"
    )


def latest_files(sheets: DataFrame) -> DataFrame:
    """The latest file of each cohort and layout."""
    order = Window.partitionBy("cohort_id", "layout").orderBy(F.desc("uploaded_at"), F.desc("sheet_id"))
    return (
        sheets.withColumn("_v", F.row_number().over(order))
        .where(F.col("_v") == 1)
        .select("sheet_id", "cohort_id", "layout")
    )


def first_occurrences(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The first occurrence (lowest line_no, then col_no) of each key."""
    first = F.min(F.struct("line_no", "col_no", "title", "rating", "sheet_id")).alias("f")
    return rows.groupBy(*keys).agg(first).select(
        *keys,
        F.col("f.title").alias("title"),
        F.col("f.rating").alias("rating"),
        F.col("f.sheet_id").alias("sheet_id"),
        F.col("f.line_no").alias("line_no"),
    )


def cohort_ratings(sheets: DataFrame, lines: DataFrame, layout: str, keep_null: bool = False) -> DataFrame:
    """Ratings of each cohort's latest file of one layout: rows
    (cohort_id, user_id, item_id, title, rating, sheet_id, line_no), first
    occurrence of each (user, movie), unrated cells dropped."""
    current = latest_files(sheets).where(F.col("layout") == layout)
    rows = read_matrix(sheets.join(current.select("sheet_id"), "sheet_id"), lines, layout)
    if not keep_null:
        rows = rows.where(F.col("rating").isNotNull())
    rows = rows.join(current.select("sheet_id", "cohort_id"), "sheet_id")
    return first_occurrences(rows, ["cohort_id", "user_id", "item_id"])


def survey_current_ratings(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """One clean ratings table over all cohorts from each cohort's current
    file: its latest ``user_rows`` file, else its latest ``item_rows`` file."""
    by_user = cohort_ratings(sheets, lines, USER_ROWS)
    by_item = cohort_ratings(sheets, lines, ITEM_ROWS).join(
        latest_files(sheets).where(F.col("layout") == USER_ROWS).select("cohort_id"), "cohort_id", "left_anti"
    )
    cols = ["cohort_id", "user_id", "item_id", "title", "rating", "sheet_id"]
    return by_user.select(*cols).unionByName(by_item.select(*cols))


def sheet_summary(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Data-quality profile per file: data lines, header columns, filled and
    unreadable cells, short lines and density."""
    parsed = parsed_lines(sheets, lines)
    head = headers(parsed).withColumn("n_cols", (F.size("header") - 1).cast("long"))
    data = parsed.join(head, "sheet_id").where(F.col("line_no") > F.col("header_line"))
    per_line = data.select(
        "sheet_id",
        (F.size("cells") < F.size("header")).alias("short"),
        F.aggregate(
            F.slice(F.col("header"), 2, F.size(F.col("header")) - 1),
            F.struct(F.lit(0).alias("i"), F.lit(0).cast("long").alias("filled"), F.lit(0).cast("long").alias("bad")),
            lambda acc, h: _count_cell(acc, F.get(F.col("cells"), acc["i"] + 1)),
        ).alias("counts"),
    )
    totals = per_line.groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("counts.filled").alias("n_filled"),
        F.sum("counts.bad").alias("n_unreadable"),
        F.count(F.when(F.col("short"), F.lit(1))).alias("n_short"),
    )
    summary = (
        sheets.select("sheet_id", "cohort_id", "layout")
        .join(head.select("sheet_id", "n_cols"), "sheet_id", "left")
        .join(totals, "sheet_id", "left")
    )
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0).cast("long"))
    n_cols = F.coalesce(F.col("n_cols"), F.lit(0).cast("long"))
    return summary.select(
        "sheet_id",
        "cohort_id",
        "layout",
        n_rows.alias("n_rows"),
        n_cols.alias("n_cols"),
        F.coalesce(F.col("n_filled"), F.lit(0).cast("long")).alias("n_filled"),
        F.coalesce(F.col("n_unreadable"), F.lit(0).cast("long")).alias("n_unreadable"),
        F.coalesce(F.col("n_short"), F.lit(0).cast("long")).alias("n_short"),
        F.when(n_rows * n_cols > 0, F.col("n_filled") / (n_rows * n_cols)).alias("density"),
    )


def _count_cell(acc: Column, cell: Column) -> Column:
    rated = clean_rating(cell).isNotNull()
    has_text = F.coalesce(F.regexp_replace(cell, r"\s", "") != "", F.lit(False))
    return F.struct(
        (acc["i"] + 1).alias("i"),
        (acc["filled"] + F.when(rated, F.lit(1)).otherwise(F.lit(0))).alias("filled"),
        (acc["bad"] + F.when(~rated & has_text, F.lit(1)).otherwise(F.lit(0))).alias("bad"),
    )


def survey_layout_check(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Per cohort with both layouts: every (user, movie) whose rating differs
    between the latest files of the two layouts, or exists in only one."""
    by_user = cohort_ratings(sheets, lines, USER_ROWS, keep_null=True).select(
        "cohort_id", "user_id", "item_id", F.col("rating").alias("user_rating"), F.lit(True).alias("_u")
    )
    by_item = cohort_ratings(sheets, lines, ITEM_ROWS, keep_null=True).select(
        "cohort_id", "user_id", "item_id", F.col("rating").alias("item_rating"), F.lit(True).alias("_i")
    )
    both = (
        latest_files(sheets)
        .groupBy("cohort_id")
        .agg(F.count_distinct("layout").alias("_layouts"))
        .where(F.col("_layouts") == 2)
        .select("cohort_id")
    )
    joined = by_user.join(by_item, ["cohort_id", "user_id", "item_id"], "full_outer").join(both, "cohort_id")
    status = (
        F.when(F.col("_i").isNull(), F.lit("only_user_rows"))
        .when(F.col("_u").isNull(), F.lit("only_item_rows"))
        .otherwise(F.lit("different"))
    )
    return joined.where(
        F.col("_u").isNull() | F.col("_i").isNull() | ~F.col("user_rating").eqNullSafe(F.col("item_rating"))
    ).select("cohort_id", "user_id", "item_id", "user_rating", "item_rating", status.alias("status"))


def dense_vectors(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Observed cells of every ``user_rows`` line, keyed by file and column
    position; a user who repeats within a file keeps their first line."""
    rows = read_user_matrix(sheets, lines)
    first_line = rows.groupBy("sheet_id", "user_id").agg(F.min("line_no").alias("line_no"))
    return (
        rows.join(first_line, ["sheet_id", "user_id", "line_no"])
        .where(F.col("rating").isNotNull())
        .select("sheet_id", "user_id", F.col("col_no").alias("position"), "rating")
    )

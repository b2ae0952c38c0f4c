"""Taking newly arrived survey files into the survey ratings.

Files come from two places, loaded sheets and fresh uploads, and are told apart
by a ``file`` key. A record of all files seen says which were taken in and which
are held back, and why. Only cohorts with files that the record does not know
are read again, so loading the same files twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neighbourly.sources import surveys
from neighbourly.sources.tables import VersionedTable, input_fingerprint, job_folder, read_table

SOURCES = {"sheets": ("sheet_lines", "sheet_id"), "uploads": ("upload_lines", "upload_id")}
RECORD_SCHEMA = "source string, file_id bigint, cohort_id bigint, layout string, file_name string, reason string"
RATINGS_COLUMNS = ["cohort_id", "user_id", "item_id", "title", "rating", "source", "file_id"]


def all_files(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The files of both sources and their lines; ``tables`` by name. The key
    of a file is called sheet_id, as the survey readers expect."""
    files, lines = [], []
    for source, (lines_name, key) in SOURCES.items():
        file = F.concat(F.lit(f"{source}:"), F.col(key)).alias("sheet_id")
        about = (F.lit(source).alias("source"), F.col(key).alias("file_id"))
        files.append(tables[source].select(file, *about, "cohort_id", "layout", "file_name", "uploaded_at"))
        lines.append(tables[lines_name].select(file, "line_no", "line"))
    return files[0].unionByName(files[1]), lines[0].unionByName(lines[1])


def current_file_ratings(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each cohort's ratings from its current file: the latest with a line per
    user if there is one, else the latest with a line per movie; of files with
    one time, uploads come before sheets and higher ids before lower ones."""
    order = Window.partitionBy("cohort_id").orderBy(
        F.desc(F.col("layout") == surveys.USER_ROWS), F.desc("uploaded_at"), F.desc(F.col("source") == "uploads"), F.desc("file_id")
    )
    current = files.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")
    by_user, by_item = (surveys.read_matrix(current, lines, layout) for layout in (surveys.USER_ROWS, surveys.ITEM_ROWS))
    rated = by_user.unionByName(by_item).where("rating is not null").join(current.select("sheet_id", "cohort_id"), "sheet_id")
    first = surveys.first_occurrences(rated, ["cohort_id", "user_id", "item_id"])
    return first.join(current.select("sheet_id", "source", "file_id"), "sheet_id").select(*RATINGS_COLUMNS)


def take_in(spark: SparkSession, table_dir: str, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Bring the stored survey ratings of ``table_dir`` up to date with
    ``files`` (everything that has arrived so far) and return them.

    Files without a usable header are held back: they are recorded with their
    reason and never hide an older good file. The record is written last, so a
    run that stops half-way is made good by the next.
    """
    ratings, record = VersionedTable(spark, f"{table_dir}/ratings"), VersionedTable(spark, f"{table_dir}/files")
    known = record.read() if record.exists() else spark.createDataFrame([], RECORD_SCHEMA)
    fresh = files.join(known, ["source", "file_id"], "left_anti")
    if record.exists() and fresh.isEmpty():
        return ratings.read()
    cohorts = fresh.select("cohort_id").distinct()
    affected = files.join(cohorts, "cohort_id", "left_semi")
    problems = surveys.header_problems(affected, lines)
    loaded = current_file_ratings(affected.join(problems, "sheet_id", "left_anti"), lines)
    if ratings.exists():
        loaded = ratings.read().join(cohorts, "cohort_id", "left_anti").unionByName(loaded)
    written = ratings.write(loaded)
    seen = affected.join(problems, "sheet_id", "left").select("source", "file_id", "cohort_id", "layout", "file_name", "reason")
    record.write(known.join(cohorts, "cohort_id", "left_anti").unionByName(seen))
    return written


def survey_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sheets and uploads into the survey ratings table."""
    names = [name for source, (lines, _) in SOURCES.items() for name in (source, lines)]
    files, lines = all_files({name: read_table(spark, data_dir, name) for name in names})
    return take_in(spark, job_folder(spark, "survey_intake", data_dir, input_fingerprint(spark, data_dir, names)), files, lines)

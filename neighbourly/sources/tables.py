"""Access to the input tables and to the folders jobs write into."""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


# Part of every stored table's folder name. Raise it when a change to cleaning
# or similarity makes tables stored earlier differ from new ones.
LOGIC_VERSION = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<data_dir>/<name>.parquet``.

    Times in the inputs are UTC wall-clock values stored without a zone;
    they are read as ordinary (zoned) timestamps so that jobs compare and
    print them the same way whatever the session's reader defaults.
    """
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    return df.select(
        *[
            F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_parquet(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return it read back. The
    shuffle files behind it go as soon as the table is written, not when the
    session next frees memory, so a job of many steps holds those of one."""
    conf, cleanup = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(cleanup, "false")
    conf.set(cleanup, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        conf.set(cleanup, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: the session's checkpoint directory, or
    the folder named in spark.checkpoint.dir. When neither is set, a fresh
    folder under the session's warehouse folder is used, which is shared
    storage on a cluster."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = os.path.join(output_root(spark), "_checkpoints", uuid.uuid4().hex)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder for tables written by the ready-made jobs: the session's
    warehouse folder, ``spark.sql.warehouse.dir``, under ``neighbourly``."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "neighbourly")


def job_folder(spark: SparkSession, job: str, data_dir: str, inputs: str = "") -> str:
    """Output folder of one job over one input folder. The input folder (and
    ``inputs``, a fingerprint of the input files when given) is part of the
    name so that runs over different inputs never mix."""
    place = data_dir if ":" in data_dir else os.path.abspath(data_dir)
    tag = uuid.uuid5(uuid.NAMESPACE_URL, f"{place}|{inputs}|{LOGIC_VERSION}").hex[:12]
    return os.path.join(output_root(spark), job, tag)


def input_fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A digest of the files behind the named tables: every file's path,
    length and modification time. Any rewrite of an input changes it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in sorted(names):
        path = jvm.org.apache.hadoop.fs.Path(os.path.join(data_dir, f"{name}.parquet"))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            status = files.next()
            parts.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def materialized(
    spark: SparkSession, job: str, data_dir: str, inputs: list[str], build: Callable[[], DataFrame]
) -> DataFrame:
    """The table ``build()`` computes from the named input tables, written
    once per version of those inputs and read back by every later call.

    Jobs that share an expensive intermediate (the current ratings, a fitted
    neighbourhood) read it as a column-pruned parquet scan instead of
    recomputing it in every plan; a changed input gets a new folder, so a
    stale result is never served.
    """
    table = VersionedTable(spark, job_folder(spark, job, data_dir, input_fingerprint(spark, data_dir, inputs)))
    if table.exists():
        return table.read()
    return table.write(build())


class VersionedTable:
    """A parquet table kept as a folder of complete versions.

    Every write goes to a new ``version=...`` subfolder and the table reads
    as its newest complete version (one with Spark's ``_SUCCESS`` marker).
    An update is a new version built from the current one, so a job that
    stops half-way leaves the current version untouched, and rerunning it
    simply writes a newer version. Nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str, marker: str = "_SUCCESS"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.marker = marker

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hadoop_path.getFileSystem(conf), jvm

    def versions(self) -> list[str]:
        """Complete versions, oldest first."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("version="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), self.marker)):
                    found.append(name)
        return sorted(found)

    @staticmethod
    def tag_of(version: str) -> int:
        """The number a version name starts with: a batch id for tagged
        writes, the write time in milliseconds otherwise."""
        return int(version[len("version="):].split("-", 1)[0])

    def latest_tag(self) -> int | None:
        names = self.versions()
        return self.tag_of(names[-1]) if names else None

    def read_tag(self, at_most: int) -> DataFrame | None:
        """The newest complete version whose tag is at most ``at_most``, or
        None when there is none."""
        names = [n for n in self.versions() if self.tag_of(n) <= at_most]
        return self.spark.read.parquet(f"{self.path}/{names[-1]}") if names else None

    def current_path(self) -> str | None:
        names = self.versions()
        return f"{self.path}/{names[-1]}" if names else None

    def exists(self) -> bool:
        return self.current_path() is not None

    def read(self) -> DataFrame:
        current = self.current_path()
        if current is None:
            raise FileNotFoundError(f"no complete version of {self.path}")
        return self.spark.read.parquet(current)

    def new_version_path(self, tag: int | None = None) -> str:
        """A fresh folder for the next version; it counts once its marker
        exists. ``tag`` (such as a stream's batch id) replaces the write time
        at the start of the name; the random suffix keeps a retried write
        from ever meeting the folder of an earlier attempt."""
        number = int(time.time() * 1000) if tag is None else tag
        return f"{self.path}/version={number:015d}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, tag: int | None = None) -> DataFrame:
        """Write ``df`` as the newest version and return it read back."""
        target = self.new_version_path(tag)
        write_parquet(df, target)
        return self.spark.read.parquet(target)

"""Tables that are updated in place of a few buckets.

Rows are dealt into buckets by a hash of their key. An update reads and
rewrites only the buckets it touches, into new files, and then writes a
manifest that names the current folder of every bucket. The newest complete
manifest is the table, so an update that stops half-way changes nothing, and
readers never see part of one. Folders of earlier versions are kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neighbourly.sources.tables import VersionedTable

BUCKETS = 64


class BucketedTable:
    """A parquet table of ``schema`` in ``buckets`` parts by ``keys``. The
    number of buckets must stay the same for a table's whole life."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.keys, self.buckets = spark, path.rstrip("/"), schema, keys, buckets
        self.manifests = VersionedTable(spark, f"{self.path}/manifest")

    def bucket(self) -> Column:
        """The bucket of a row."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def folders(self) -> dict[int, str]:
        """Where each bucket that has rows is now."""
        if not self.manifests.exists():
            return {}
        return {row.bucket: row.folder for row in self.manifests.read().collect()}

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The whole table, or some of its buckets."""
        folders = self.folders()
        wanted = folders if buckets is None else set(buckets) & set(folders)
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(folders[b] for b in sorted(wanted)))

    def touched(self, *rows: DataFrame) -> set[int]:
        """The buckets that rows with this table's keys belong to."""
        return {r[0] for df in rows for r in df.select(self.bucket()).distinct().collect()}

    def update(self, buckets: set[int], merge: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the given buckets by ``merge`` of their present rows, whose
        result must belong to the same buckets."""
        if not buckets:
            return
        target = f"{self.path}/data-{uuid.uuid4().hex}"
        merge(self.read(buckets)).withColumn("bucket", self.bucket()).write.partitionBy("bucket").parquet(target)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        names = [f.getPath().getName() for f in files if f.isDirectory()]
        fresh = {int(name.split("=")[1]): f"{target}/{name}" for name in names if name.startswith("bucket=")}
        kept = {b: folder for b, folder in self.folders().items() if b not in buckets}
        rows = self.spark.createDataFrame(sorted((kept | fresh).items()), "bucket int, folder string")
        self.manifests.write(rows.coalesce(1))

"""Tables kept current by key, where new rows are written beside the old and merged when read.

A write costs as much as its own rows, however large the table is. From time to
time all changes are folded into a base table, so that reading stays fast.

Files of a table::

    base=<n>/                                a folded table; it counts once it holds PUBLISHED
    changes=<n>/run=<run>/batch_id=<id>/     rows written since base n; n is 0 before the first base
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PUBLISHED = "_PUBLISHED"


class MergedTable:
    """One table at ``path`` with the columns of ``schema``.

    ``merge`` turns all rows into the current ones. It must give the same
    result in any order, for repeated rows and for rows merged before, as
    "newest row per key" does. Then a write that failed or ran twice does no
    harm. Only one job may write or fold a table at a time; reading is free.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path, schema, merge

    def _folder(self, *names: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, *names))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _names(self, *names: str) -> list[str]:
        """The names in a folder of the table; none if it doesn't exist."""
        files, path = self._folder(*names)
        return [found.getPath().getName() for found in files.listStatus(path)] if files.exists(path) else []

    def _bases(self) -> list[int]:
        """The numbers of all bases, published or not."""
        return sorted(int(name.removeprefix("base=")) for name in self._names() if name.startswith("base="))

    def published(self) -> int:
        """The number of the base that readers use, or 0 before the first."""
        for number in reversed(self._bases()):
            files, marker = self._folder(f"base={number}", PUBLISHED)
            if files.exists(marker):
                return number
        return 0

    def write(self, rows: DataFrame, run: str | None = None, batch_id: int = 0) -> None:
        """Add rows to the changes. Writing a batch of the same run again replaces it."""
        target = os.path.join(self.path, f"changes={self.published()}", f"run={run or uuid.uuid4().hex}", f"batch_id={batch_id}")
        rows.select(*self.schema.names).write.mode("overwrite").parquet(target)

    def n_changes(self) -> int:
        """How many batches have been written since the last fold."""
        changes = f"changes={self.published()}"
        return sum(len(self._names(changes, run)) for run in self._names(changes))

    def base(self) -> DataFrame:
        """The rows of the published base alone; none before the first fold."""
        number = self.published()
        if not number:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.path, f"base={number}"))

    def read(self) -> DataFrame:
        """The current rows."""
        number = self.published()
        changes = f"changes={number}"
        if not self._names(changes):
            return self.base()
        written = self.spark.read.schema(self.schema).parquet(os.path.join(self.path, changes)).select(*self.schema.names)
        return self.merge(self.base().unionByName(written) if number else written).select(*self.schema.names)

    def fold(self) -> DataFrame:
        """Fold base and changes into a new base and return it; without changes, nothing is done.

        The new base is compared with the merged table and then published by
        creating one empty file. Readers see the old state up to that moment,
        so a fold that is cut short leaves the table as it was; what it wrote
        is never read. Folders of earlier bases are kept; they can be deleted
        when nobody reads them any more.
        """
        if self._names(f"changes={self.published()}"):
            name = f"base={max([0, *self._bases()]) + 1}"
            self.read().write.parquet(os.path.join(self.path, name))
            written = self.spark.read.schema(self.schema).parquet(os.path.join(self.path, name))
            self._compare(written, self.read())
            files, marker = self._folder(name, PUBLISHED)
            files.create(marker, False).close()
        return self.base()

    def _compare(self, written: DataFrame, merged: DataFrame) -> None:
        """Raise if two tables differ in their number of rows or in the sum of their rows' hashes."""

        def sums(df: DataFrame) -> tuple:
            hashed = [F.sum(F.xxhash64(F.lit(seed), *self.schema.names).cast("decimal(38,0)")) for seed in (1, 2)]
            return tuple(df.agg(F.count("*"), *hashed).first())

        if sums(written) != sums(merged):
            raise RuntimeError(f"{self.path} changed while it was folded; the new base is not used")

"""Stores written and read back by the batch jobs: history, features, models and metrics.

Tables that later runs go on from are a :class:`Store`. The published
leaderboard is JSON, for readers other than Spark.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was written there yet; other failures are raised."""
    empty = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(empty.schema).parquet(path).select(*empty.columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty


#: Additions are merged into one folder when there are this many.
MOST_FOLDERS = 32


class Store:
    """A lasting table under a path, whose content is what its commits say.

    A write first puts its rows into a folder of their own and then adds one
    commit, which makes them count. A run that stops in between changes nothing
    and can be repeated. Readers keep the version that they began with. Folders
    of earlier versions stay until someone deletes them.
    """

    COMMIT = "number long, folder string, adds boolean, run string, committed_at timestamp"

    def __init__(self, spark: SparkSession, path: str, schema: str, by: tuple[str, ...] = (), form: str = "parquet"):
        self.spark, self.path, self.schema, self.by, self.form = spark, path, schema, by, form

    def commits(self) -> DataFrame:
        """The manifest: which run wrote which folder, and whether it replaced the table or added to it."""
        return read_if_written(self.spark, os.path.join(self.path, "commits"), self.COMMIT)

    def run(self) -> str | None:
        """The run that wrote last; none before the first."""
        last = self.commits().orderBy(F.desc("number"), F.desc("folder")).first()
        return last and last.run

    def _folders(self) -> list[str]:
        log = sorted(self.commits().collect(), key=lambda c: (c.number, c.folder))
        replaced = max((i for i, c in enumerate(log) if not c.adds), default=0)
        return [os.path.join(self.path, c.folder) for c in log[replaced:]]

    def read(self) -> DataFrame:
        """The rows that count now; an empty table before the first commit."""
        folders = self._folders()
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        read = self.spark.read.format(self.form).schema(self.schema)
        # Each partitioned folder is a table of its own to Spark.
        tables = [read.load(f) for f in folders] if self.by else [read.load(folders)]
        return reduce(DataFrame.unionByName, tables).select(*StructType.fromDDL(self.schema).names)

    def replace(self, rows: DataFrame, run: str = "") -> DataFrame:
        """Put ``rows`` in place of all that is there; they may be computed from it."""
        return self._commit(rows, False, run)

    def add(self, rows: DataFrame, key: list[str], run: str = "") -> DataFrame:
        """Add the rows whose key is not there yet; of several with one key, any."""
        known = self.read()
        fresh = rows.dropDuplicates(key).join(known.select(*key), key, "left_anti")
        if len(self._folders()) >= MOST_FOLDERS:
            return self.replace(known.unionByName(fresh.select(*known.columns)), run)
        return self._commit(fresh, True, run)

    def _commit(self, rows: DataFrame, adds: bool, run: str) -> DataFrame:
        folder = uuid.uuid4().hex
        rows = rows.select(*StructType.fromDDL(self.schema).names)
        if self.by:
            # A few tasks for each value, so that neither files nor tasks get many or large.
            rows = rows.repartition(*self.by, F.pmod(F.xxhash64(*rows.columns[:2]), F.lit(4)))
        rows.write.format(self.form).partitionBy(*self.by).save(os.path.join(self.path, folder))
        number = (self.commits().agg(F.max("number")).first()[0] or 0) + 1
        commit = self.spark.createDataFrame([(number, folder, adds, run)], "number long, folder string, adds boolean, run string")
        commit.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
            os.path.join(self.path, "commits")
        )
        return self.read()

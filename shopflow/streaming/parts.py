"""Results of landed files, kept in parts that each count exactly once.

A triggered stream hands over its micro-batches; whatever a job makes of one
is written to a folder of its own, and a record says which folders count. A
batch that a stopped run leaves unrecorded is made again by the next run, in
a new folder, and one that is recorded is never made again. Records are
written in one file each, so several results can become valid together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopflow.sources.schemas import FEEDS
from shopflow.sources.sinks import checkpoint_root, warehouse_root

RECORD = "name string, batch bigint, folder string"


class Parts:
    """The parts kept under one name, as ``(name, batch, folder)`` entries.

    Only the list of entries reaches the driver: one per micro-batch or run.
    """

    def __init__(self, spark: SparkSession, owner: str):
        self.spark = spark
        self.root = f"{warehouse_root(spark)}/{owner}"
        self.checkpoints = f"{checkpoint_root(spark)}/streams/{owner}"
        self.entries = self._recorded()

    def _recorded(self) -> list[tuple[str, int, str]]:
        try:
            return [tuple(row) for row in self.spark.read.schema(RECORD).parquet(f"{self.root}/record").collect()]
        except AnalysisException as error:
            if "PATH_NOT_FOUND" in (error.getCondition() or ""):
                return []
            raise

    def write(self, df: DataFrame) -> str:
        """Store ``df`` in a new folder, which doesn't count before it is recorded."""
        folder = f"{self.root}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return folder

    def record(self, entries: Iterable[tuple[str, int, str]]) -> None:
        """Make all ``entries`` valid at once."""
        entries = list(entries)
        self.spark.createDataFrame(entries, RECORD).coalesce(1).write.mode("append").parquet(f"{self.root}/record")
        self.entries += entries

    def last(self, name: str) -> int:
        """The highest batch number recorded under ``name``, -1 if there is none."""
        return max((batch for known, batch, _ in self.entries if known == name), default=-1)

    def read(self, name: str, schema: StructType, after: int = -1, until: int | None = None) -> DataFrame:
        """The recorded parts of ``name`` whose batch number is above ``after`` and at most ``until``."""
        folders = [f for known, b, f in self.entries if known == name and b > after and (until is None or b <= until)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def take(self, entity: str, landing_dir: str, make: Callable[[DataFrame], DataFrame], fmt: str = "parquet") -> StructType:
        """Store ``make`` of each micro-batch of files that newly landed for a feed; returns its columns.

        A feed whose folder doesn't exist yet is left for a later run.
        """
        name, schema = FEEDS[entity]
        made = make(self.spark.createDataFrame([], schema)).schema
        recorded = {batch for known, batch, _ in self.entries if known == entity}

        def keep(rows: DataFrame, batch: int) -> None:
            if batch not in recorded:
                self.record([(entity, batch, self.write(make(rows)))])

        try:
            landed = self.spark.readStream.format(fmt).schema(schema).load(f"{landing_dir.rstrip('/')}/{name}")
        except AnalysisException as error:
            if "PATH_NOT_FOUND" in (error.getCondition() or ""):
                return made
            raise
        stream = landed.writeStream.foreachBatch(keep).option("checkpointLocation", f"{self.checkpoints}/{entity}")
        stream.trigger(availableNow=True).start().awaitTermination()
        return made

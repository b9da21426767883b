"""Shared helpers: text batches inside tasks, and tables stored between jobs."""

from __future__ import annotations

import os
import uuid
import weakref
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.sources.sinks import checkpoint_root

#: Spark setting that removes shuffle files when a job has ended, not when memory is next cleaned up.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders of the tables that ``stored`` has made and not yet removed.
_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def text_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns every text operator reads, as (doc_id, text); other columns are dropped."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``column``, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def stored(df: DataFrame, name: str, *used: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    Later jobs then start from files that every executor can read, so a lost
    executor never sends them back to the start. What was shuffled for it is
    freed at once, and so are those of the tables in ``used`` that earlier
    calls made; nothing may read them any more.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    for made in filter(None, [_folders.pop(table, None) for table in used]):
        folder = spark._jvm.org.apache.hadoop.fs.Path(made)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

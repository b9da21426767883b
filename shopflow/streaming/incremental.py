"""Incremental silver tables from newly landed feed files (Structured Streaming).

Each feed lands as files in its own folder. A triggered run reads only the
files its checkpoint has not seen, applies the same stateless silver
transform as the batch job and appends the result to the target through
Spark's file sink, whose commit log makes every file count exactly once:
a stopped and restarted run neither repeats nor loses rows. Rule violations
are counted per micro-batch with a named ``observe`` and reported in the
query's progress.

The gold marts stay batch jobs over the stored silver tables: the silver
transforms are row-local, so the appended silver tables equal the batch
ones, and rebuilding the marts from them gives the batch marts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.columns import as_of_literal
from shopflow.operators import quality, silver
from shopflow.plans.layers import (
    COMMENTS,
    ENTITIES,
    TABLES,
    build_gold,
    count_tables,
    environment_namespace,
    layer_of,
    list_published,
    store_layer_table,
)
from shopflow.session import REPORTING_CUTOFF, use_utc
from shopflow.sources.schemas import FEEDS
from shopflow.sources.sinks import checkpoint_root, ensure_namespace, register_table, set_table_properties, warehouse_root

STREAM_NAMESPACE = "retail_incremental"


@dataclass
class StreamRun:
    """Outcome of one triggered run: the target read back and per-batch metrics."""

    target: DataFrame
    batches: list[dict] = field(default_factory=list)


def landing_folder(landing_dir: str, entity: str) -> str:
    """Folder where files of an entity's feed land (named after the feed)."""
    return f"{landing_dir.rstrip('/')}/{FEEDS[entity][0]}"


def stream_locations(spark: SparkSession, table: str, namespace: str = STREAM_NAMESPACE) -> tuple[str, str]:
    """(target folder, checkpoint folder) of a streamed table.

    Targets live in the warehouse, checkpoints under ``spark.checkpoint.dir``;
    both are fixed by the table name so a later run resumes the same stream.
    """
    target = f"{warehouse_root(spark)}/{namespace}.db/{table}"
    checkpoint = f"{checkpoint_root(spark)}/streams/{namespace}/{table}"
    return target, checkpoint


def _enrich(entity: str, df: DataFrame, as_of, ingestion_time: str) -> DataFrame:
    if entity not in silver.SILVER_TRANSFORMS:
        raise KeyError(entity)
    enriched = silver.SILVER_TRANSFORMS[entity](df, as_of_literal(as_of))
    if ingestion_time == "batch":
        # In a stream, current_timestamp() is the micro-batch's time.
        enriched = enriched.withColumn("ingestion_timestamp", F.current_timestamp())
    elif ingestion_time != "as_of":
        raise ValueError("ingestion_time must be 'batch' or 'as_of'")
    return enriched


def _start(source: DataFrame, target: str, checkpoint: str, fmt: str):
    return (
        source.writeStream.format(fmt)
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _finish(query, metrics_name: str | None) -> list[dict]:
    """Wait for a stream to end and return its micro-batches.

    Spark keeps the progress of the latest batches only, so it is gathered
    while the stream runs; a batch that slipped through raises an error.
    """
    batches, ended = {}, False
    while not ended:
        ended = query.awaitTermination(0.5)
        for p in query.recentProgress:
            if p.numInputRows or p.batchId not in batches:
                batches[p.batchId] = p
    if query.exception() is not None:
        raise query.exception()
    if batches and len(batches) <= max(batches) - min(batches):
        raise RuntimeError("the progress of some micro-batches was lost")
    out = []
    for _, p in sorted(batches.items()):
        observed = (p.observedMetrics or {}).get(metrics_name) if metrics_name else None
        out.append(
            {
                "batch_id": p.batchId,
                "input_rows": p.numInputRows,
                "metrics": observed.asDict() if observed is not None else {},
            }
        )
    return out


def run_stream(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    checkpoint: str,
    metrics_name: str | None = None,
    fmt: str = "parquet",
) -> list[dict]:
    """Append ``source`` (a streaming DataFrame) to ``target`` until every
    available file is processed, then stop.

    Returns one dict per micro-batch: ``batch_id``, ``input_rows`` and the
    ``metrics`` observed under ``metrics_name``.
    """
    if source is None:
        return []
    return _finish(_start(source, target, checkpoint, fmt), metrics_name)


def _missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in (err.getCondition() or "")


def _open(reader, folder: str) -> DataFrame | None:
    """The file stream over ``folder``, or None while the folder does not exist."""
    try:
        return reader.load(folder)
    except AnalysisException as err:
        if _missing_path(err):
            return None
        raise


def read_target(spark: SparkSession, spec: StreamSpec, fmt: str = "parquet") -> DataFrame:
    """The stream's target table; empty (with the stream's schema) before any file landed."""
    try:
        return spark.read.format(fmt).load(spec.target)
    except AnalysisException as err:
        if _missing_path(err):
            schema = spec.schema if spec.source is None else spec.source.schema
            return spark.createDataFrame([], schema)
        raise


@dataclass
class StreamSpec:
    """One stream of a multi-stream run: source, target, checkpoint, metrics name.

    ``source`` is None when the landing folder does not exist yet (nothing
    has landed); ``schema`` is then the schema the target will have.
    """

    source: DataFrame | None
    target: str
    checkpoint: str
    metrics_name: str | None = None
    schema: object = None


def name_target(spark: SparkSession, table: str, spec: StreamSpec, namespace: str = STREAM_NAMESPACE, fmt: str = "parquet") -> DataFrame:
    """Give a stream's target its name in the catalog, with comment and quality property.

    Returns the table, which has its columns and no rows before any file landed.
    """
    ensure_namespace(spark, namespace)
    name = f"{namespace}.{table}"
    register_table(spark, name, spec.target, spec.schema if spec.source is None else spec.source.schema, fmt)
    set_table_properties(spark, name, {"quality": layer_of(table), "comment": COMMENTS[table]})
    return spark.table(name)


def run_streams(specs: list[StreamSpec], fmt: str = "parquet", concurrent: bool = False) -> list[list[dict]]:
    """Run several triggered streams and wait for all of them.

    With ``concurrent`` the streams start together, which helps a cluster
    with idle capacity; by default they run one after another, which was
    faster on a single machine where each stream already uses every core.
    """
    if not concurrent:
        return [run_stream(s.source.sparkSession, s.source, s.target, s.checkpoint, s.metrics_name, fmt)
                if s.source is not None else [] for s in specs]
    queries = [_start(s.source, s.target, s.checkpoint, fmt) if s.source is not None else None for s in specs]
    return [_finish(q, s.metrics_name) if q is not None else [] for q, s in zip(queries, specs)]


def silver_stream(
    spark: SparkSession,
    entity: str,
    landing_dir: str,
    as_of=REPORTING_CUTOFF,
    namespace: str = STREAM_NAMESPACE,
    ingestion_time: str = "batch",
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamSpec:
    """The stream that appends newly landed files of one feed to ``silver_<entity>``."""
    use_utc(spark)
    _, schema = FEEDS[entity]
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    table = f"silver_{entity}"
    target, checkpoint = stream_locations(spark, table, namespace)
    rules = quality.RULES_BY_TABLE[table]
    metrics_name = f"{namespace}.{table}.rules"
    raw = _open(reader, landing_folder(landing_dir, entity))
    if raw is None:
        empty = _enrich(entity, spark.createDataFrame([], schema), as_of, ingestion_time)
        return StreamSpec(None, target, checkpoint, metrics_name, empty.schema)
    counted = raw.observe(metrics_name, F.count(F.lit(1)).alias("rows"), *[r.violations() for r in rules])
    enriched = _enrich(entity, counted, as_of, ingestion_time)
    return StreamSpec(enriched, target, checkpoint, metrics_name)


def bronze_stream(spark: SparkSession, entity: str, landing_dir: str,
                  namespace: str = STREAM_NAMESPACE, fmt: str = "parquet") -> StreamSpec:
    """The stream that appends newly landed files of one feed, unchanged, to ``bronze_<entity>``."""
    use_utc(spark)
    _, schema = FEEDS[entity]
    raw = _open(spark.readStream.format(fmt).schema(schema), landing_folder(landing_dir, entity))
    target, checkpoint = stream_locations(spark, f"bronze_{entity}", namespace)
    return StreamSpec(raw, target, checkpoint, schema=schema)


def incremental_silver(
    spark: SparkSession,
    entity: str,
    landing_dir: str,
    as_of=REPORTING_CUTOFF,
    namespace: str = STREAM_NAMESPACE,
    ingestion_time: str = "batch",
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamRun:
    """Process newly landed files of one feed into ``silver_<entity>``.

    The feed is read as a file stream with its declared schema; each
    micro-batch is enriched as in the batch silver job (for products, rows
    whose ``is_active`` is not exactly ``'Y'`` are dropped) and appended.
    Rule violations (and the rows the drop rule removes) are counted per
    micro-batch, over the batch's input rows.
    """
    spec = silver_stream(spark, entity, landing_dir, as_of, namespace, ingestion_time, max_files_per_trigger, fmt)
    batches = run_stream(spark, spec.source, spec.target, spec.checkpoint, spec.metrics_name, fmt)
    record_rule_counts(spark, f"silver_{entity}", batches, namespace)
    return StreamRun(read_target(spark, spec, fmt), batches)


RULE_COUNT_SCHEMA = (
    "table_name string, batch_id bigint, input_rows bigint, rule_name string, failed bigint"
)


def record_rule_counts(spark: SparkSession, table: str, batches: list[dict],
                       namespace: str = STREAM_NAMESPACE) -> DataFrame | None:
    """Append the per-micro-batch rule counts of one run to
    ``<namespace>.stream_rule_counts`` and return the appended rows.

    One row per batch and rule; a restarted run reports only its own new
    batches, so nothing is recorded twice.
    """
    rows = [
        (table, int(b["batch_id"]), int(b["input_rows"]), rule, int(n))
        for b in batches
        for rule, n in b["metrics"].items()
        if rule != "rows"
    ]
    if not rows:
        return None
    df = spark.createDataFrame(rows, RULE_COUNT_SCHEMA)
    target, _ = stream_locations(spark, "stream_rule_counts", namespace)
    df.write.mode("append").parquet(target)
    return df


def incremental_bronze(spark: SparkSession, entity: str, landing_dir: str,
                       namespace: str = STREAM_NAMESPACE, fmt: str = "parquet") -> StreamRun:
    """Append newly landed files of one feed, unchanged, to ``bronze_<entity>``."""
    spec = bronze_stream(spark, entity, landing_dir, namespace, fmt)
    batches = run_stream(spark, spec.source, spec.target, spec.checkpoint, fmt=fmt)
    return StreamRun(read_target(spark, spec, fmt), batches)


def incremental_refresh_all(
    spark: SparkSession,
    landing_dir: str,
    as_of=REPORTING_CUTOFF,
    namespace: str = STREAM_NAMESPACE,
    fmt: str = "parquet",
    concurrent: bool = False,
) -> DataFrame:
    """A triggered refresh after new files land.

    Bronze and silver take only the new files (per their checkpoints), then
    the four gold marts are rebuilt in batch from the stored silver tables
    and replace the previous marts. All twelve can then be read by name, also
    while a feed hasn't landed yet. Returns one row per table:
    ``table_name``, ``layer``, ``row_count``.

    Silver rows are stamped with ``as_of`` as their ingestion time here, so
    the rebuilt marts equal a full batch refresh for the same ``as_of``.
    """
    specs = {f"bronze_{e}": bronze_stream(spark, e, landing_dir, namespace, fmt) for e in ENTITIES}
    specs.update(
        {f"silver_{e}": silver_stream(spark, e, landing_dir, as_of, namespace, "as_of", None, fmt) for e in ENTITIES}
    )
    runs = run_streams(list(specs.values()), fmt, concurrent=concurrent)
    for name, batches in zip(specs, runs):
        if name.startswith("silver_"):
            record_rule_counts(spark, name, batches, namespace)
    stored = {name: name_target(spark, name, spec, namespace, fmt) for name, spec in specs.items()}
    s = {e: stored[f"silver_{e}"] for e in ENTITIES}
    t = as_of_literal(as_of)
    perf = None
    for table in TABLES[8:]:
        out = store_layer_table(build_gold(table, s, t, product_performance=perf), table, namespace)
        if table == "gold_product_performance":
            perf = out
    return count_tables(spark, namespace)


def publish_incremental_tables(spark: SparkSession, landing_dir: str, schema: str = "retail_live", environment: str = "dev",
                               as_of=REPORTING_CUTOFF, fmt: str = "parquet") -> DataFrame:
    """Take newly landed files into the twelve tables of ``<schema>_<environment>`` and list these.

    Feeds may land at different times: the tables of a missing one exist with
    their columns and no rows until a later run finds its files.
    """
    namespace = environment_namespace(schema, environment)
    incremental_refresh_all(spark, landing_dir, as_of, namespace, fmt)
    return list_published(spark, namespace)

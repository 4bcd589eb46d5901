"""Stream sources and an idempotent, restart-safe table sink.

Progress (source offsets, operator state) lives in the query's checkpoint
folder. The sink writes each micro-batch into its own ``epoch=N`` folder with
overwrite, so a batch that is replayed after a failure replaces its own output
instead of adding to it: together with the checkpoint that gives exactly-once
results without a transactional table format.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from matchup_features.functions.columns import literal_rows

EPOCH_COL = "epoch"


def read_feed_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Files arriving in ``folder`` (matching ``file_glob``) as a stream with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def epoch_writer(table_path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch to ``{table_path}/epoch={id}``, replacing a replay."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{table_path}/{EPOCH_COL}={epoch_id}")

    return write


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "update", available_now: bool = True,
               state_provider: str | None = ROCKSDB_STATE_PROVIDER) -> StreamingQuery:
    """Starts the query; with ``available_now`` processes everything present, then stops.

    Exact de-duplication keeps one state entry per play for as long as a
    re-sent copy may arrive, so state grows with the feed. ``state_provider``
    (RocksDB by default) keeps it on executor disk instead of the JVM heap;
    the query takes the setting when it starts (and keeps it across restarts,
    as it is recorded in the checkpoint), so the session's own value is put
    back right after.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = stream.sparkSession.conf
    previous = conf.get(STATE_PROVIDER_KEY) if state_provider else None
    if state_provider:
        conf.set(STATE_PROVIDER_KEY, state_provider)
    try:
        query = writer.start()
    finally:
        if state_provider:
            conf.set(STATE_PROVIDER_KEY, previous)
    if available_now:
        query.awaitTermination()
    return query


def read_epoch_table(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """Every row written by the epoch sink, with its ``epoch``; empty before the first batch."""
    full = T.StructType([*schema.fields, T.StructField(EPOCH_COL, T.LongType())])
    try:
        return spark.read.schema(full).parquet(table_path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return literal_rows(spark, [], full)


def latest_per_key(rows: DataFrame, keys: Sequence[str], order_col: str = EPOCH_COL) -> DataFrame:
    """For each key, the row with the greatest ``order_col`` (an aggregate, combined map-side)."""
    others = [c for c in rows.columns if c not in keys and c != order_col]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])

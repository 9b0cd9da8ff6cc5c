"""Write streams to versioned folders and replay recorded logs as streams."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from semgraph.runtime import count_input_files, materialize
from semgraph.sources.files import create_text_atomically, exists
from semgraph.sources.versions import Change, VersionedFolder

BatchHandler = Callable[[DataFrame], Mapping[str, Change]]


def write_versions(
    stream: DataFrame, folder: VersionedFolder, process_batch: BatchHandler
) -> DataStreamWriter:
    """Return a writer that commits each processed micro-batch as one version, exactly once.

    Each version records its batch ID, so batches that Spark replays after a restart are skipped.
    The checkpoint is stored in the same folder. The caller sets a trigger and starts the query.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize skipped batches too: Spark only saves streaming state when a batch is computed.
        df = materialize(batch)
        if batch_id > folder.batch_id:
            folder.commit(
                process_batch(_rebind_to_folder_session(df, folder)), batch_id
            )

    writer = stream.writeStream.foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{folder.path}/checkpoint")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_as_stream(
    log: DataFrame, folder: VersionedFolder, num_batches: int = 3
) -> DataFrame:
    """Replay a recorded log as a file stream, in micro-batches ordered by ``received_at``.

    Rows are staged once, unchanged, in the folder's ``inbox``, so a later call resumes the stream.
    Interrupted staging is rerun, which the stream sees as duplicate deliveries. Rows with a null
    ``received_at`` come first.
    """
    spark = log.sparkSession
    inbox = f"{folder.path}/inbox"
    if not exists(spark, f"{inbox}.complete"):
        ts_expr = "unix_micros(received_at)"
        min_ts, max_ts = log.selectExpr(
            f"nvl(min({ts_expr}), 0)", f"nvl(max({ts_expr}), 0)"
        ).first()
        interval = (max_ts - min_ts) // num_batches + 1
        for start in range(min_ts, max_ts + 1, interval):
            bounds = f"timestamp_micros({start}) AND timestamp_micros({start + interval - 1})"
            predicate = f"received_at BETWEEN {bounds} OR received_at IS NULL AND {start == min_ts}"
            log.where(predicate).write.mode("append").parquet(inbox)
        create_text_atomically(spark, f"{inbox}.complete", "")
    num_files = count_input_files(spark.read.schema(log.schema).parquet(inbox))
    reader = spark.readStream.schema(log.schema)
    return reader.option(
        "maxFilesPerTrigger", max(num_files // num_batches, 1)
    ).parquet(inbox)


def _rebind_to_folder_session(df: DataFrame, folder: VersionedFolder) -> DataFrame:
    """Rebind a micro-batch to the folder's SparkSession.

    Micro-batches belong to a cloned session in which adaptive query execution may be disabled.
    """
    return folder.spark.createDataFrame([], df.schema).limit(0).union(df)

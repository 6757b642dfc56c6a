"""Write a stream to a layer with exactly-once semantics."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame

from roadmart.session import default_settings
from roadmart.sources.layers import Layer

# Records can be redelivered at any time, so no watermark can expire the deduplication state. RocksDB keeps that state
# off-heap and checkpoints it incrementally. Explicit session settings override these defaults.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_CONF_LOCK = Lock()


def run_stream(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, Layer], None],
    output_mode: str = "append",
    every: str | None = None,
) -> Layer:
    """Write each micro-batch to the layer in `folder` using `write_batch`, and return the layer when the query ends.

    By default the query stops after processing all available data; a trigger interval `every`, such as '1 minute',
    keeps it running. Each micro-batch is committed with its batch ID, so replays after a restart are idempotent.
    For stateful streams, `write_batch` must read its micro-batch exactly once.
    """
    layer = Layer(stream_df.sparkSession, folder)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = layer.notes.get("micro_batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{folder} holds micro-batch {last_batch_id}, but its checkpoint is back at {batch_id}"
            )
        if batch_id == last_batch_id:
            # Stateful operators commit their state only when the micro-batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        write_batch(batch_df, layer)
        layer.publish(micro_batch=batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/_checkpoint"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A query copies the session configuration on start, so these settings are only needed during startup.
    with _CONF_LOCK, default_settings(stream_df.sparkSession, _STATE_STORE_CONF):
        query = writer.trigger(**trigger).foreachBatch(publish_batch).start()
    query.awaitTermination()
    return layer

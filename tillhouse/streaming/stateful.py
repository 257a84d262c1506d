"""Runs streams that Spark aggregates by key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Passes the groups that each batch changes to ``process``, with state in RocksDB, until nothing more is available.

    Only the query started here uses that state store; the session keeps its own setting.
    """
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (stream.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()

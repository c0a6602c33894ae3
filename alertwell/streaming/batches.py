"""Draining a stream in bounded micro-batches and calling functions on each batch."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

LEAST_STORES = 16  # leaves room for a cluster that grows after the first start


@contextmanager
def few_state_stores(spark: SparkSession) -> Iterator[None]:
    """Gives stateful queries started inside about one state store per core.

    Every micro-batch opens and commits files for each store, even one without
    news, so that the usual 200 shuffle partitions cost more than the messages.
    The number is fixed by a query's first start and kept in its checkpoint.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), max(LEAST_STORES, spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def apply_each_batch(
    stream: DataFrame,
    checkpoint: str,
    fn: Callable[..., None],
    trigger: dict | None = None,
    output_mode: str = "append",
    **kwargs,
) -> StreamingQuery:
    """Starts a query that calls ``fn(batch, epoch_id, **kwargs)`` on each micro-batch.

    The read position lives in ``checkpoint``: a micro-batch whose call did
    not complete is replayed with the same ``epoch_id`` after a restart, so a
    function that overwrites what it wrote for that id leaves no second copy.
    The default trigger drains what is available and stops.
    """
    bound = partial(fn, **kwargs) if kwargs else fn
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(bound).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def drain(stream: DataFrame, checkpoint: str, fn: Callable[..., None], **kwargs) -> StreamingQuery:
    """Applies ``fn`` to every batch of the backlog and returns once it is read."""
    query = apply_each_batch(stream, checkpoint, fn, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query

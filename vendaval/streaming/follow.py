"""Run streaming queries over an inbox with exactly-once semantics.

Spark's checkpoint guarantees that every file is included in a micro-batch and replays any interrupted micro-batch.
The warehouse commits a micro-batch's tables together with its batch id, so replays are detected and skipped. The
checkpoint is stored inside the warehouse, because neither is valid without the other.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vendaval.errors import JobError
from vendaval.session import scratch_scope
from vendaval.sources.feed import Inbox, select_feed_columns
from vendaval.sources.warehouse import Changes, Warehouse
from vendaval.streaming.memory import COMPACTION_THRESHOLD, compact_state_tables

BatchHandler = Callable[[DataFrame, int], None]


def get_output_warehouse(
    warehouse: Warehouse, stream_fn: Callable[..., StreamingQuery]
) -> Warehouse:
    """Return a dedicated warehouse for a stream that loads no shared table, so that streams can run concurrently."""
    return warehouse.child(f"streams/{stream_fn.__name__}")


def start(
    warehouse: Warehouse,
    stream_df: DataFrame,
    name: str,
    handler: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch and its batch id to ``handler``.

    ``every`` is the trigger interval, such as "10 minutes". Without it, the query processes available data and stops.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            handler(batch_df, batch_id)

    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.root.child(f"checkpoints/{name}")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch_with_cleanup).start()


def follow(
    warehouse: Warehouse,
    inbox: Inbox,
    name: str,
    build_changes: Callable[[DataFrame], Changes],
    every: str | None,
) -> StreamingQuery:
    """Stream the inbox and commit the result of ``build_changes`` exactly once per micro-batch; see `start`."""
    step = f"streams/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = warehouse.note(step)
        if last_committed_id is None or batch_id > last_committed_id:
            warehouse.commit(
                step,
                replace(
                    build_changes(select_feed_columns(batch_df, dated=True)),
                    note=batch_id,
                ),
            )
            compact_state_tables(warehouse, COMPACTION_THRESHOLD)
        elif batch_id < last_committed_id:
            raise JobError(
                f"The checkpoint of {name} is older than its tables; restore it before going on"
            )

    return start(warehouse, inbox.stream(), name, process_batch, every)

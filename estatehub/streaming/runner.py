"""Run streams in micro-batches and keep derived tables in sync with their state.

An entity can change no matter how old it is, so there are no watermarks and state never expires.
State is stored in keyed tables rather than the streaming state store, so that batch jobs can read
it and updates and deletes can propagate through joins and rankings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from estatehub.sinks.destinations import Destination
from estatehub.storage.tables import KeyedTable
from estatehub.workspace import Workspace


def read_stream(run: Workspace, name: str) -> DataFrame:
    """Read an input as a stream.

    Apply filters to the stream itself: those inside a batch are not pushed down to the file scan.
    """
    return run.inputs.stream(name, run.settings.files_per_batch)


def read_backlog(run: Workspace, name: str) -> DataFrame:
    """Read an input as a stream with all available files in each batch, for order-sensitive jobs.

    Files can arrive out of order, so a batch limited to some of them could skip earlier rows.
    """
    return run.inputs.stream(name)


def for_each_batch(
    run: Workspace,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch` on each new micro-batch, resuming from the checkpoint `name`.

    After an interruption the last batch is replayed with the same batch ID, so `process_batch`
    must be idempotent.
    """
    interval = run.settings.trigger_interval
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", (run.store.root / "checkpoints" / name).path)
        .trigger(**{"processingTime": interval} if interval else {"availableNow": True})
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def follow(
    run: Workspace,
    destination: Destination,
    upstream: KeyedTable,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Sync a destination with ``transform(upstream)``, recomputing only the changed keys.

    The destination's key must be a subset of the upstream key, and `transform` must process each
    key independently. The destination records the last upstream version it synced, so it also
    catches up after a pause.
    """
    if destination.is_paused(run) or not upstream.exists:
        return
    table = destination.state(run.store, bucketed=True)
    synced_version = table.version.mark
    latest_version = upstream.version.number
    if synced_version != latest_version:
        changed_df = (
            upstream.touched_since(synced_version)
            if isinstance(synced_version, int) and synced_version < latest_version
            else None
        )
        if changed_df is None:
            table.sync(transform(upstream.read()), mark=latest_version)
        else:
            keys_df = changed_df.select(*destination.key).distinct()
            table.sync(
                transform(upstream.read_for(keys_df)),
                within=keys_df,
                mark=latest_version,
            )
    destination.forward(run, table)


def sync_and_read_destination(
    run: Workspace,
    destination: Destination,
    upstream: KeyedTable,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run a final `follow`, in case no batch has run, and return the destination's rows."""
    follow(run, destination, upstream, transform)
    table = destination.state(run.store)
    return (
        table.read() if table.exists else table.read(transform(upstream.read()).schema)
    )

"""Keeping a per-key result current while its input arrives in micro-batches.

Each micro-batch (``foreachBatch``) adds its rows to a keyed table, finds the keys it
touches and recomputes the result for those keys from every stored row of theirs. Rows and
results are dealt to parts by key: a batch reads and writes only the parts its keys lie in,
and the files of all others stay as they are. A late row therefore re-clusters its whole
key, however old the rows it joins. Writes are named after the batch, so one replayed after
a restart from the stream checkpoint finds its work done: no row is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.session import computed_once
from timeweave.sinks.keyed import KeyedTable


def _null_safe_filter(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    renamed = keys_df.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = [rows[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys]
    return rows.join(renamed, cond, how)


def refresh_keys(batch_rows: DataFrame, batch_id: int, store: KeyedTable, result: KeyedTable, recompute: Callable[[DataFrame], DataFrame]) -> None:
    """Apply one micro-batch: store its rows and recompute the keys it touches.

    ``store`` and ``result`` have the same keys and number of parts.
    """
    name, keys = f"{batch_id:012x}", store.keys
    store.write(batch_rows, name)
    touched = computed_once(store.read(added_by=name).select(*keys).distinct())
    parts = store.parts_of(touched)
    fresh = recompute(_null_safe_filter(store.read(parts=parts), touched, keys, "left_semi"))
    others = _null_safe_filter(result.read(parts=parts), touched, keys, "left_anti")
    result.write(others.unionByName(fresh.select(*others.columns)), name, parts)


def run_available(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Process everything the source holds now, in micro-batches, then stop.

    Progress is kept in ``checkpoint``; a later call resumes after the last committed
    batch.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

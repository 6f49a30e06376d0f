"""Work on many small groups of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: The columns of one group.
Group = dict[str, np.ndarray]


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[Group]:
    """The groups of sorted rows, also those that several batches hold."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if waiting and len(batch) and (batch[keys].iloc[-1] == waiting[0][keys].iloc[0]).all():
            waiting.append(batch)
            continue
        rows = pd.concat([*waiting, batch], ignore_index=True)
        if len(rows):
            columns = {name: rows[name].to_numpy() for name in rows.columns}
            starts = np.flatnonzero(np.logical_or.reduce([columns[k][1:] != columns[k][:-1] for k in keys])) + 1
            starts = [0, *starts.tolist()]
            for at, until in zip(starts, starts[1:], strict=False):
                yield {name: values[at:until] for name, values in columns.items()}
            waiting = [rows.iloc[starts[-1] :]]
    if waiting:
        rows = pd.concat(waiting, ignore_index=True)
        yield {name: rows[name].to_numpy() for name in rows.columns}


def map_groups(rows: DataFrame, keys: list[str], function: Callable[[Group], pd.DataFrame], schema: str) -> DataFrame:
    """What ``function`` returns for each group of rows with equal ``keys`` (never null).

    ``applyInPandas`` sends each group on its own, which costs more than the work on a small
    group. Here they travel in batches. A task holds one batch and one group at a time.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for group in _whole_groups(batches, keys):
            part = function(group)
            if len(part):
                found.append(part)
                size += len(part)
            if size > 10_000:
                yield pd.concat(found, ignore_index=True)
                found, size = [], 0
        if found:
            yield pd.concat(found, ignore_index=True)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)

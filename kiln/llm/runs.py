"""Reading sorted partitions run by run."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup the batches of a sorted partition so that rows with equal integer ``keys`` come together.

    Only the last run of what has been read is held back.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        other = np.flatnonzero(np.logical_or.reduce([c != c[-1] for c in columns]))
        start = int(other[-1]) + 1 if len(other) else 0
        goes_on = held and all(held[-1].column(k)[-1].as_py() == c[0] for k, c in zip(keys, columns))
        if start or not goes_on:
            if held or start:
                yield pa.Table.from_batches([*held, batch.slice(0, start)]).combine_chunks()
            held = [batch.slice(start)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()

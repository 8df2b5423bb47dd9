"""Stream sorted record batches in pieces that hold whole groups of equal keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 50_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows or one larger group; input must be sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        # The last group may go on in the next batch.
        cut = count - batch.num_rows + int(np.searchsorted(keys, keys[-1]))
        if cut == count - batch.num_rows and held[0].column(key)[0].as_py() == keys[-1]:
            continue
        if cut == count - batch.num_rows:
            cut = int(np.searchsorted(table[key].to_numpy(), keys[-1]))
        yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        count -= cut
    if count:
        yield pa.Table.from_batches(held)


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Positions where a new run of equal keys begins, and the length at the end."""
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)])) if len(keys) else np.zeros(1, int)

"""Array helpers shared by the operators that work on sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables that never cut a run of equal keys.

    Memory holds one batch and the run that its end leaves open.
    """
    open_run: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        if open_run and open_run[0][key][0].as_py() == keys[-1]:
            open_run.append(batch)
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        yield pa.Table.from_batches([*open_run, batch.slice(0, last)])
        open_run = [batch.slice(last)]
    if open_run:
        yield pa.Table.from_batches(open_run)


def bounded_groups(
    batches: Iterator[pa.RecordBatch], key: str, most: int
) -> Iterator[tuple[pa.Table, bool]]:
    """Like ``whole_groups``, but a run that outgrows ``most`` rows comes in several tables of
    its own.  Yields each table and whether its runs are whole.

    Memory holds ``most`` rows and one batch.
    """
    held: list[pa.RecordBatch] = []
    open_key, large = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        more = 0 if open_key is None else int(np.searchsorted(keys, open_key, side="right"))
        if more:
            held.append(batch.slice(0, more))
        large = large or sum(b.num_rows for b in held) > most
        if large and sum(b.num_rows for b in held) > (most if more == len(keys) else 0):
            yield pa.Table.from_batches(held), False
            held = []
        if more == len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if held or last > more:
            yield pa.Table.from_batches([*held, batch.slice(more, last - more)]), True
        open_key, held, large = keys[-1], [batch.slice(last)], False
    if held:
        yield pa.Table.from_batches(held), not large


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal values start in a sorted array."""
    if not len(keys):
        return np.empty(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))

"""Streaming jobs: equal to their batch counterparts, independent of micro-batch
boundaries, and exactly-once across a stop and restart."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pitchbook.streaming import cancellations, jobs

HOUR = 3600


def split_table(root: str, name: str, folder: str, parts: int, order: str | None = None) -> list[str]:
    """Write table ``name`` of ``root`` as ``parts`` files (in ``order``), oldest first."""
    table = pq.read_table(os.path.join(root, f"{name}.parquet"))
    if order:
        table = table.sort_by(order)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


class State:
    """The state of one match, as Spark hands it to the job."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 6), st.booleans()), min_size=1, max_size=6), max_size=6))
def test_standing_signups_of_a_match_in_any_micro_batches(batches):
    state, total = State(), 0
    for batch in batches:
        rows = pd.DataFrame(batch, columns=["player_id", "at", "cancels"])
        total += sum(int(found["change"].sum()) for found in cancellations.standing_changes((7,), [rows[:2], rows[2:]], state))
    events = [event for batch in batches for event in batch]
    last = {player: max(at for p, at, cancels in events if cancels and p == player) for player, _, c in events if c}
    assert total == sum(not cancels and at > last.get(player, -1) for player, at, cancels in events)

"""Repair of damaged conversations with the cheapest edits.

A repaired conversation may open with a system turn; after it user and
assistant take turns, and the assistant has the last word.  Turns can be kept,
given another role, deleted or inserted, each at a cost, so a repair is a path
through a lattice: how many turns are done, and whose turn was last.  The
auction algorithm for shortest paths finds its cost: a path grows from the
start to the neighbour that costs least, and draws back wherever a node's price
turns out too low.  At the end every arc of every cheapest path is tight (its
cost is the difference of its ends' prices), and the path whose edits come
first in alphabetical order is traced along tight arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = "\\x20\\x09-\\x0D"
#: Faults of a turn; the first that holds counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: What edits cost: Delete, Insert, Keep, Role changed; and what a truncated turn adds if it stays.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
LEFT_TRUNCATED = 3

#: Whose turn was last: nobody's, the system's, the user's, the assistant's.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = ("", "system", "user", "assistant")
#: Prices where a conversation may end: before anything was said, or after the assistant.
NEVER = 1 << 60
END = (0, NEVER, NEVER, 0)
#: Longer conversations are solved in pieces of so many turns, from the last to the first.
TURNS_AT_ONCE = 32


class Lattice:
    """The edits of a piece of a conversation, with each node's price for reaching the end.

    A turn is a byte: four times who speaks (0 for other roles), plus its
    fault.  Node ``4 * i + last`` stands before turn ``i``.  ``ends`` are the
    exact prices behind the last turn; only the last piece inserts turns there.
    """

    def __init__(self, turns: bytes, ends: tuple[int, ...], last_piece: bool):
        self.turns, self.ends, self.last_piece = turns, ends, last_piece
        self.goal = 4 * (len(turns) + 1)
        self.ways: dict[int, list[tuple[str, int, int]]] = {}
        # No way past a turn costs less than its fault does, so these prices are low enough to start with.
        least = [min(ends)]
        for turn in reversed(turns):
            least.append(least[-1] + (0, COSTS["D"], COSTS["D"], LEFT_TRUNCATED)[turn % 4])
        self.prices = [price for price in reversed(least) for _ in range(4)] + [0]

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """Edit, cost and next node of each way on, in the edits' alphabetical order; the way to the goal has no edit."""
        if node not in self.ways:
            self.ways[node] = list(self._arcs(*divmod(node, 4)))
        return self.ways[node]

    def _arcs(self, place: int, last: int) -> Iterator[tuple[str, int, int]]:
        after, behind = NEXT[last], 4 * (place + 1)
        at_end = place == len(self.turns)
        if at_end and self.ends[last] < NEVER:
            yield "", self.ends[last], self.goal
        if not at_end:
            yield "D", COSTS["D"], behind + last
        if not at_end or self.last_piece:
            yield "I", COSTS["I"], 4 * place + after
        if at_end or self.turns[place] % 4 in (BLANK, DUPLICATE):
            return
        speaker, fault = divmod(self.turns[place], 4)
        more = LEFT_TRUNCATED if fault == TRUNCATED else 0
        if speaker == after or (speaker == SYSTEM and last == NOBODY):
            yield "K", COSTS["K"] + more, behind + speaker
        yield "R", COSTS["R"] + more, behind + after

    def price(self, start: int) -> int:
        """The cost of the cheapest way from ``start`` to the goal, found by auction."""
        prices, path = self.prices, [start]
        while path[-1] != self.goal:
            node = path[-1]
            least, target = min((cost + prices[to], to) for _, cost, to in self.arcs(node))
            if prices[node] == least:
                path.append(target)
                continue
            prices[node] = least
            if len(path) > 1:
                path.pop()
        return prices[start]

    def trace(self, start: int) -> tuple[str, int]:
        """The first in alphabetical order of the cheapest edits from ``start``, and who speaks last after them.

        The price of ``start`` must be known.
        """
        prices, dead = self.prices, set()
        path = [("", start)]
        while True:
            node = path[-1][1]
            tight = ((edit, to) for edit, cost, to in self.arcs(node) if prices[node] == cost + prices[to] and to not in dead)
            step = next(tight, None)
            if step is None:
                # Prices off the cheapest ways may still be too low, so a tight arc can lead nowhere.
                dead.add(node)
                path.pop()
            elif step[1] == self.goal:
                return "".join(edit for edit, _ in path), node % 4
            else:
                path.append(step)


@lru_cache(maxsize=1 << 16)
def start_prices(turns: bytes, ends: tuple[int, ...], last_piece: bool) -> tuple[int, ...]:
    """What everything from the first of ``turns`` on costs, by who spoke last before it; the least price is taken off all."""
    lattice = Lattice(turns, ends, last_piece)
    prices = [lattice.price(last) for last in range(4)]
    return tuple(price - min(prices) for price in prices)


@lru_cache(maxsize=1 << 16)
def piece_edits(turns: bytes, ends: tuple[int, ...], last_piece: bool, last: int) -> tuple[str, int]:
    """The edits of one piece after ``last`` spoke, and who speaks last after it."""
    lattice = Lattice(turns, ends, last_piece)
    lattice.price(last)
    return lattice.trace(last)


def cheapest_edits(turns: bytes) -> str:
    """The edits (Delete, Insert, Keep, Role changed) that repair ``turns``, as initials in order."""
    pieces = [turns[start : start + TURNS_AT_ONCE] for start in range(0, len(turns), TURNS_AT_ONCE)] or [b""]
    ends = [END]
    for number in range(len(pieces) - 1, 0, -1):
        ends.append(start_prices(pieces[number], ends[-1], len(ends) == 1))
    edits, last = [], NOBODY
    for piece in pieces:
        found, last = piece_edits(piece, ends.pop(), not ends, last)
        edits.append(found)
    return "".join(edits)


def edit_steps(turns: bytes) -> Iterator[tuple[str, int | None, int, int]]:
    """Each edit of ``turns`` with the place of its turn (none if inserted), the turn's fault and who speaks now (0 if deleted)."""
    place, last = 0, NOBODY
    for edit in cheapest_edits(turns):
        fault = SOUND if edit == "I" else turns[place] % 4
        if edit == "D":
            yield edit, place, fault, NOBODY
        else:
            last = turns[place] // 4 if edit == "K" else NEXT[last]
            yield edit, None if edit == "I" else place, fault, last
        place += edit != "I"


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches_of(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, 1 << 14):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def find_edits(turns: DataFrame) -> DataFrame:
    """The edits for turns with ``conversation``, ``place`` and ``code``: one row each, with columns as in ``schema``.

    Conversations stream through their tasks, which hold a byte per turn.
    """
    schema = pa.schema([
        ("conversation", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("place", pa.int64()),
        ("fault", pa.int32()), ("speaker", pa.int32()),
    ])

    def find(batches):
        steps = (
            (name, step, *edit)
            for name, group in groupby(_rows_of(batches), lambda row: row[0])
            for step, edit in enumerate(edit_steps(bytes(code for _, code in group)))
        )
        return _batches_of(steps, schema)

    ordered = turns.repartition("conversation").sortWithinPartitions("conversation", "place")
    return ordered.select("conversation", "code").mapInArrow(
        find, "conversation long, step long, edit string, place long, fault int, speaker int"
    )


def repair_conversations(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The edits that repair each conversation, one row for each of its turns and each inserted one.

    Columns: ``conversation``, ``step`` (from 0), ``edit`` (Delete, Insert,
    Keep, Role changed), ``fault``, ``old_role``, ``role`` and ``text``.  The
    repaired conversations are the rows without ``D``, in order of ``step``.

    Turns are in order of ``turn``, then role and text, null first.  Faults:
    1 blank (white space only, or null), 2 duplicate (role and text of an
    earlier turn), 3 truncated (the last character that isn't white space is
    none of ``.!?``), else 0.  Blank turns and duplicates are deleted.  A role
    counts by its first letter; turns of other roles than system, user and
    assistant get one of these or go.  Conversation ids are whole numbers;
    turns without one form a conversation.  Other columns are left out.
    """
    in_order = Window.partitionBy("conversation").orderBy(*[F.asc_nulls_first(c) for c in ("turn", "old_role", "said")])
    placed = turns.select(
        F.col(conversation).cast("long").alias("conversation"), F.col(turn).alias("turn"),
        F.col(role).alias("old_role"), F.col(text).alias("said"),
    ).withColumn("place", F.row_number().over(in_order).cast("long") - 1)
    whole, initial = F.coalesce(F.col("said"), F.lit("")), F.substring("old_role", 1, 1)
    light = placed.select(
        "conversation", "place",
        F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0).alias("speaker"),
        F.sha2(F.to_json(F.struct("old_role", "said")), 256).alias("content"),
        (~whole.rlike(f"[^{SPACE}]")).alias("blank"),
        # Possessive, so that long runs of white space are read once.
        (~whole.rlike(f"[.!?][{SPACE}]*+\\z")).alias("truncated"),
    )
    earlier = F.row_number().over(Window.partitionBy("conversation", "content").orderBy("place")) > 1
    fault = F.when(F.col("blank"), BLANK).when(earlier, DUPLICATE).when(F.col("truncated"), TRUNCATED).otherwise(SOUND)
    edits = find_edits(light.select("conversation", "place", (F.col("speaker") * 4 + fault).alias("code"))).alias("e")
    texts = placed.select(F.col("conversation").alias("of"), F.col("place").alias("at"), "old_role", "said")
    new_role = F.get(F.array(*[F.lit(name) for name in ROLES]), "speaker")
    return edits.join(texts, F.col("conversation").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at")), "left").select(
        "conversation", "step", "edit", "fault", "old_role",
        F.when(F.col("edit") == "K", F.col("old_role")).when(F.col("edit") != "D", new_role).alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("said")).alias("text"),
    )


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row per conversation: counts of its faults, the cost and initials of its edits, and a digest of the repaired turns.

    ``illegal`` counts neighbours, before the repair, other than system-user,
    user-assistant and assistant-user.  The digest is the SHA-256 of the lines
    ``role:text``.  Conversations stream through their tasks.
    """
    schema = pa.schema(
        [("conversation", pa.int64())]
        + [(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
        + [("audit", pa.string()), ("repaired_sha256", pa.string())]
    )

    def summarise(batches):
        for name, group in groupby(_rows_of(batches), lambda row: row[0]):
            faults, illegal, cost, before, audit, digest, kept = [0] * 4, 0, 0, None, [], hashlib.sha256(), False
            for _, edit, fault, old_role, role, text in group:
                audit.append(edit)
                cost += COSTS[edit] + (LEFT_TRUNCATED if fault == TRUNCATED and edit != "D" else 0)
                if edit != "I":
                    faults[fault] += 1
                    initial = (old_role or " ")[:1]
                    illegal += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                if edit != "D":
                    digest.update(("\n" * kept + f"{role}:{text}").encode())
                    kept = True
            yield name, *faults[1:], illegal, cost, "".join(audit), digest.hexdigest()

    ordered = edits.repartition("conversation").sortWithinPartitions("conversation", "step")
    return ordered.select("conversation", "edit", "fault", "old_role", "role", "text").mapInArrow(
        lambda batches: _batches_of(summarise(batches), schema),
        "conversation long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
    )

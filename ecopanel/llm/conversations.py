"""Repair of conversations whose turns are blank, repeated, cut off or out of turn.

A repaired conversation has an optional system turn and then user and assistant turns in
alternation, ending with the assistant.  Edits along the rows of a conversation form a lattice
of (rows done, last role kept); the cheapest way through it is searched from both ends at once.

Long conversations are cut into pieces of bounded length that are solved apart, for every
role before and after them, and then joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ecopanel.llm.storage import written
from ecopanel.session import ship_package

# Costs of the edits; a cut-off turn that is not deleted costs LEFT_CUT more.
KEEP, REROLE, DELETE, INSERT, LEFT_CUT = 0, 1, 2, 5, 5

# What was kept last: nothing, a system, a user or an assistant turn; and what may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWERS = {NOTHING: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
COMPLETE = (NOTHING, ASSISTANT)
END = 4
ROLES = {USER: "user", ASSISTANT: "assistant"}

# A row is written as one letter: 4 x (its role, OTHER for unknown ones) + its fault.
OTHER = 0
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)

# Rows of a piece: 2 to this power at most.
PIECE_BITS = 9

CHARACTER = r"[^\x20\x09-\x0D]"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"


def _row(letter: str) -> tuple[int, int]:
    return divmod(ord(letter) - 65, 4)


@lru_cache(maxsize=None)
def _edits(letter: str) -> list[tuple[int, str, int, int]]:
    """Edits of one row: cost, initial, and the role kept last before and after it."""
    role, fault = _row(letter)
    edits = [(DELETE, "D", state, state) for state in FOLLOWERS]
    if fault in (FINE, TRUNCATED):
        more = LEFT_CUT if fault == TRUNCATED else 0
        for state, followers in FOLLOWERS.items():
            for to in followers:
                if to == role:
                    edits.append((KEEP + more, "K", state, to))
                elif to in ROLES:
                    edits.append((REROLE + more, "R", state, to))
    return edits


INSERTS = [(INSERT, "I", state, to) for state, after in FOLLOWERS.items() for to in after if to in ROLES]


@lru_cache(maxsize=100_000)
def cheapest_edits(rows: str, entry: int, exits: tuple[int, ...], last: bool) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from ``entry`` to one of ``exits``.

    Ties go to the initials that come first in ASCII order.  Turns can be inserted before
    every row, and behind all of them if these rows are the ``last`` of their conversation.
    Searches forwards and backwards at once.  A node's place decides between equal costs, so
    its cheapest neighbours are always done before it and its label is final when it's taken.
    """
    n = len(rows)
    labels = [{(0, entry): (0, "")}, {(n, state): (0, "") for state in exits}]
    heaps = [[(0, 0, entry)], sorted((0, -n, state) for state in exits)]
    done: list[set[tuple[int, int]]] = [set(), set()]
    best = min((0 for node in labels[0] if node in labels[1]), default=float("inf"))
    # Crossings that cost as much as the best one are finished too: they may have lesser initials.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        back = heaps[1][0][0] < heaps[0][0][0]
        cost, at, state = heappop(heaps[back])
        at = abs(at)
        if (at, state) in done[back]:
            continue
        done[back].add((at, state))
        initials = labels[back][at, state][1]
        steps = []
        if at < n and not back:
            steps += [(c, x, at + 1, to) for c, x, start, to in _edits(rows[at]) if start == state]
        if at > 0 and back:
            steps += [(c, x, at - 1, start) for c, x, start, to in _edits(rows[at - 1]) if to == state]
        if at < n or last:
            steps += [
                (c, x, at, start if back else to)
                for c, x, start, to in INSERTS
                if (to if back else start) == state
            ]
        for more, initial, to, role in steps:
            label = (cost + more, initial + initials if back else initials + initial)
            known = labels[back].get((to, role))
            if known is None or label < known:
                labels[back][to, role] = label
                if known is None or label[0] < known[0]:
                    heappush(heaps[back], (label[0], -to if back else to, role))
            if (to, role) in labels[not back]:
                best = min(best, label[0] + labels[not back][to, role][0])
    crossings = [
        (cost + labels[1][node][0], initials + labels[1][node][1])
        for node, (cost, initials) in labels[0].items()
        if node in labels[1]
    ]
    return min(crossings, default=None)


def piece_edits(rows: str, first: bool, last: bool) -> list[dict]:
    """The cheapest edits of a piece for every role kept last before and after it."""
    found = []
    for entry in [NOTHING] if first else FOLLOWERS:
        for leave, exits in [(END, COMPLETE)] if last else [(state, (state,)) for state in FOLLOWERS]:
            way = cheapest_edits(rows, entry, exits, last)
            if way:
                found.append({"entry": entry, "leave": leave, "cost": way[0], "initials": way[1]})
    return found


def join_pieces(pieces: list[list[dict]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits through all pieces of a conversation.

    Ways that differ in their last role differ in their initials before a piece ends, so
    their order stays the same whatever follows and a rank stands for all of it.
    """
    ways = {NOTHING: (0, 0, None)}
    for piece in pieces:
        least: dict[int, tuple] = {}
        for edit in piece:
            if edit["entry"] in ways:
                cost, rank, before = ways[edit["entry"]]
                way = (cost + edit["cost"], rank, edit["initials"], before)
                if edit["leave"] not in least or way[:3] < least[edit["leave"]][:3]:
                    least[edit["leave"]] = way
        order = sorted(least, key=lambda state: least[state][1:3])
        ways = {s: (least[s][0], order.index(s), (least[s][3], least[s][2])) for s in order}
    cost, _, chain = ways[END]
    parts = []
    while chain:
        chain, part = chain
        parts.append(part)
    return cost, "".join(reversed(parts))


def _in_order(turns: DataFrame) -> tuple[DataFrame, list]:
    """``turns`` with a digest of each text, and the columns that put a conversation in order."""
    with_digest = turns.select(
        "conv_id", "turn", "role", "text", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")
    )
    return with_digest, ["turn", "role", F.substring("text", 1, 64), "digest"]


def _piece_table(turns: DataFrame) -> DataFrame:
    """Each conversation's rows as letters, in pieces of consecutive rows."""
    rows, order = _in_order(turns)
    # Equal rows may be many; they are interchangeable, so a row number deals them out.
    ranged = rows.withColumn("row", F.monotonically_increasing_id())
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT)
    placed = written(
        ranged.select(
            "*",
            F.coalesce(role, F.lit(OTHER)).alias("kind"),
            F.when(~F.coalesce(F.col("text").rlike(CHARACTER), F.lit(False)), BLANK)
            .when(~F.col("text").rlike(ENDED), TRUNCATED)
            .otherwise(FINE)
            .alias("fault"),
            order[2].alias("opening"),
        )
        .drop("text")
        .repartitionByRange("conv_id", "turn", "role", "opening", "digest", "row")
        .sortWithinPartitions("conv_id", "turn", "role", "opening", "digest", "row")
        .select("conv_id", "turn", "role", "digest", "kind", "fault", F.monotonically_increasing_id().alias("place")),
        "turns",
    )
    firsts = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"))
    marked = placed.join(firsts.select("place", F.lit(True).alias("is_first")), "place", "left")
    fault = F.when((F.col("fault") != BLANK) & F.col("is_first").isNull(), DUPLICATE).otherwise(F.col("fault"))
    pieces = marked.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct("place", F.char(65 + 4 * F.col("kind") + fault).alias("row")))).alias("rows"),
        F.min("turn").alias("from_turn"),
        F.max("turn").alias("to_turn"),
        F.size(F.collect_set("turn")).alias("turns"),
    )
    along = Window.partitionBy("conv_id").orderBy("piece")
    return pieces.select(
        "conv_id",
        "piece",
        F.array_join("rows.row", "").alias("rows"),
        "from_turn",
        "to_turn",
        "turns",
        F.lag("piece").over(along).isNull().alias("first"),
        F.lead("piece").over(along).isNull().alias("last"),
    )


REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)
EDITS = "array<struct<entry: int, leave: int, cost: long, initials: string>>"


def _report(pieces: list[dict]) -> dict:
    """The counts and edits of one conversation from its pieces in order."""
    rows = "".join(p["rows"] for p in pieces)
    dated = [p for p in pieces if p["turns"]]
    gaps = 0
    if dated:
        shared = sum(a["to_turn"] == b["from_turn"] for a, b in zip(dated, dated[1:]))
        distinct = sum(p["turns"] for p in dated) - shared
        gaps = dated[-1]["to_turn"] - dated[0]["from_turn"] + 1 - distinct
    roles, faults = zip(*map(_row, rows))
    legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    cost, audit = join_pieces([p["edits"] for p in pieces])
    return {
        "gaps": gaps,
        "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": sum(pair not in legal for pair in zip(roles, roles[1:])),
        "cost": cost,
        "audit": audit,
    }


def find_repairs(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and the cheapest edits that repair it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Rows are ordered by
    turn, nulls first, and rows of one turn by role and text.  Returns per conv_id:

    - gaps: turn numbers missing between the smallest and the largest;
    - blank, duplicate, truncated: rows whose first fault is having no character but blanks,
      having the role and text of an earlier row, or not ending in ``.``, ``!`` or ``?``;
    - illegal: neighbours other than system-user, user-assistant and assistant-user;
    - cost and audit: the edits K(eep), R(erole), D(elete) and I(nsert) in order.

    A role counts by its first letter; a null, empty or other role can only be replaced.  A null
    text is blank.  Rows without conv_id are one conversation.  An empty table gives no rows.
    """
    ship_package(turns.sparkSession)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = [
                piece_edits(*piece)
                for piece in zip(*(batch[c].to_pylist() for c in ("rows", "first", "last")))
            ]
            way = pa.struct([("entry", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("initials", pa.string())])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ways, pa.list_(way))], [*batch.schema.names, "edits"]
            )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.RecordBatch.from_pylist([_report(pieces) for pieces in batch["pieces"].to_pylist()]) if batch.num_rows else None
            if found:
                yield pa.RecordBatch.from_arrays([batch["conv_id"], *found.columns], ["conv_id", *found.schema.names])

    pieces = _piece_table(turns)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    # Dealt by piece, so that a long conversation's pieces are solved side by side.
    solved = pieces.repartition("conv_id", "piece").mapInArrow(solve, f"{schema}, edits {EDITS}")
    parts = F.struct("piece", "rows", "from_turn", "to_turn", "turns", "edits")
    whole = solved.groupBy("conv_id").agg(F.sort_array(F.collect_list(parts)).alias("pieces"))
    return whole.mapInArrow(join, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}")


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, position (from 0), role and text.

    ``repairs`` is what ``find_repairs`` returns for the same ``turns``.  Inserted turns have an
    empty text.  A conversation's rows come together and in order.  A task reads them as a
    stream, so a conversation of any length needs memory for its audit alone.
    """
    rows, order = _in_order(turns)
    names = ["conv_id", "audit", "turn", "role", "text"]
    audits = repairs.select("conv_id", "audit", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "digest")])
    both = audits.unionByName(rows.withColumn("audit", F.lit(None).cast("string")))
    sort = ["conv_id", F.col("audit").isNull(), *order]
    stream = both.repartition("conv_id").sortWithinPartitions(*sort).select(*names)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, position = "", 0, NOTHING, 0
        for batch in batches:
            out: list[tuple] = []

            def put(conv_id, role: str | None, text: str) -> None:
                nonlocal state, position
                if role is None:
                    state = FOLLOWERS[state][-1]
                    role = ROLES[state]
                else:
                    state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                out.append((conv_id, position, role, text))
                position += 1

            for conv_id, edits, _, role, text in zip(*(batch[c].to_pylist() for c in names)):
                if edits is not None:
                    audit, at, state, position = edits, 0, NOTHING, 0
                else:
                    if audit[at] != "D":
                        put(conv_id, role if audit[at] == "K" else None, text)
                    at += 1
                while audit[at : at + 1] == "I":
                    put(conv_id, None, "")
                    at += 1
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(columns[0], batch["conv_id"].type),
                    pa.array(columns[1], pa.int64()),
                    pa.array(columns[2], pa.string()),
                    pa.array(columns[3], pa.string()),
                ],
                ["conv_id", "position", "role", "text"],
            )

    kind = turns.schema["conv_id"].dataType.simpleString()
    return stream.mapInArrow(edit, f"conv_id {kind}, position long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines, as ``apply_repairs`` returns them.

    Takes each conversation's rows together and in order, and reads them as a stream.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running, current = None, None
        for batch in batches:
            out = []
            for conv_id, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if running:
                        out.append((current, running.hexdigest()))
                    running, current = hashlib.sha256(), conv_id
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield table(out, batch["conv_id"].type)
        if running:
            yield table([(current, running.hexdigest())], kind)

    def table(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
        ids, digests = zip(*rows) if rows else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(ids, conv_type), pa.array(digests, pa.string())], ["conv_id", "sha256"])

    kind = to_arrow_type(repaired.schema["conv_id"].dataType)
    return repaired.select("conv_id", "position", "role", "text").mapInArrow(
        digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string"
    )

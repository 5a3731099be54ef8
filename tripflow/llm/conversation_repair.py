"""Repair the turns of conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant in turn,
the assistant last, without blank, repeated or cut-off turns.  Each turn is kept,
deleted or given another role, and missing turns are inserted.  The cheapest edits come
from a Viterbi search over the four things that can stand before a turn: nothing, the
system, the user or the assistant.

Conversations may be of any length.  All turns are sorted over the cluster and cut into
chunks of bounded size, which are searched in parallel:

1. Each chunk computes the costs of what follows its turns, backwards, from a guess of
   the costs behind its end.
2. Fix-up passes hand each chunk the costs that its successor found.  It recomputes its
   own only until they differ from the old ones by a constant: the choices further back
   can't change then.  Passes end when no chunk gets anything new.
3. With these costs every chunk traces its edits forwards.  Its first state is found by
   stitching together what each earlier chunk makes of each state.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.plans.workspace import Rounds, materialized

DELETE, INSERT, CUT_OFF = 4, 3, 3
REROLE = INSERT
CHUNK_BITS = 13  # 8,192 rows
WHITE = r"\x20\x09-\x0D"

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Costs of ending after each of these: a user turn lacks its answer, a system turn a whole exchange.
AT_END = (0, 2 * INSERT, INSERT, 0)


def _due(state: int) -> int:
    """Who speaks next."""
    return ASSISTANT if state == USER else USER


def _kept(state: int, initial: str) -> int | None:
    """The state after a turn keeps its role, or None if it can't stand here."""
    after = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(initial)
    return after if after == _due(state) or (state, after) == (NOTHING, SYSTEM) else None


def _options(state: int, turn: str, after: tuple) -> list[tuple[int, str, int]]:
    """(cost, edit, next state) of each edit of ``turn``: its role's initial and its fault."""
    initial, fault = turn
    options = [(DELETE + after[state], "D", state)]
    if fault not in "bd":
        cost, due, kept = CUT_OFF * (fault == "t"), _due(state), _kept(state, initial)
        options.append((cost + REROLE + after[due], "U" if due == USER else "A", due))
        if kept is not None:
            options.append((cost + after[kept], "K", kept))
    return options


@cache
def _costs(turn: str, after: tuple) -> tuple:
    costs = [min(_options(state, turn, after))[0] for state in range(4)]
    for _ in range(2):  # turns inserted before this one; more than two in a row never pay
        costs = [min(cost, INSERT + costs[_due(state)]) for state, cost in enumerate(costs)]
    return tuple(costs)


@cache
def costs_before(turn: str, after: tuple) -> tuple:
    """Costs from before ``turn`` to the end in each state, less the smallest, given those behind it."""
    costs = _costs(turn, after)
    return tuple(cost - min(costs) for cost in costs)


@cache
def cheapest_edits(state: int, turn: str, after: tuple) -> tuple[str, int]:
    """The edits before and of ``turn``, and the state behind it.

    u and a insert that role, U and A assign it, K keeps and D deletes the turn.  Of
    equally cheap edits the one whose name (Delete, Insert, Keep, Rerole) comes first.
    """
    costs, edits = _costs(turn, after), ""
    while True:
        ways = {edit: following for cost, edit, following in _options(state, turn, after) if cost == costs[state]}
        if "D" in ways:
            return edits + "D", ways["D"]
        if costs[state] != INSERT + costs[_due(state)]:
            edit = min(ways, key="KUA".index)
            return edits + edit, ways[edit]
        state = _due(state)
        edits += "u" if state == USER else "a"


def _closing(state: int) -> str:
    return {SYSTEM: "ua", USER: "a"}.get(state, "")


def _turns(initials: str, faults: str) -> list[str]:
    return [initial + fault for initial, fault in zip(initials, faults, strict=True)]


def fix_up(turns: list[str], old: tuple | None, new: tuple, leaving: tuple | None) -> tuple:
    """Costs before the first of ``turns`` when those behind the last are ``new``.

    They were ``leaving`` when those were ``old``.
    """
    for turn in reversed(turns):
        if new == old:
            return leaving
        new, old = costs_before(turn, new), old and costs_before(turn, old)
    return new


def trace(turns: list[str], state: int, behind: tuple, last: bool) -> tuple[list[str], int]:
    """The edits of each turn and the state behind the last, given the costs there."""
    costs = [behind]
    for turn in reversed(turns[1:]):
        costs.append(costs_before(turn, costs[-1]))
    edits = []
    for turn, after in zip(turns, reversed(costs), strict=True):
        edit, state = cheapest_edits(state, turn, after)
        edits.append(edit)
    if last:
        edits[-1] += _closing(state)
    return edits, state


def _fix_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            old, new, leaving = (tuple(row[name]) if row[name] else None for name in ("behind", "wanted", "before"))
            row["before"] = fix_up(_turns(row["initials"], row["faults"]), old, new, leaving)
            row["behind"] = new
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _state_maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each chunk makes of each state."""
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            turns, behind = _turns(row.pop("initials"), row.pop("faults")), tuple(row.pop("behind"))
            row["ends"] = [trace(turns, state, behind, False)[1] for state in range(4)]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([batch.schema.field("conv_id"), batch.schema.field("chunk"), ("ends", pa.list_(pa.int32()))]))


def edit_cost(edits: list[str], faults: str) -> int:
    """What ``edits`` cost, with the surcharge for turns that stay cut off."""
    letters = "".join(edits)
    inserted_or_reroled = sum(map(letters.count, "uaUA"))
    cut_off = sum(fault == "t" and "D" not in edit for edit, fault in zip(edits, faults, strict=True))
    return DELETE * letters.count("D") + INSERT * inserted_or_reroled + CUT_OFF * cut_off


def _trace_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edits, costs = [], []
        for initials, faults, last, behind, state in zip(
            *(batch.column(name).to_pylist() for name in ("initials", "faults", "last", "behind", "state")), strict=True
        ):
            found, _ = trace(_turns(initials, faults), state, tuple(behind), last)
            edits.append(",".join(found))
            costs.append(edit_cost(found, faults))
        kept = [name for name in batch.schema.names if name not in ("state", "behind")]
        columns = [*(batch.column(name) for name in kept), pa.array(edits, pa.string()), pa.array(costs, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, [*kept, "edits", "cost"])


def order_turns(turns: DataFrame) -> DataFrame:
    """All turns, stored in order: conv_id, turn, role, text, row_id and chunk.

    Sorted by conversation, turn (NULL first), role and text; ``row_id`` rises in this
    order, without gaps inside a chunk.  NULL roles and texts count as empty.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")))
    # Long texts are told apart by a hash, and repeated rows, which may be many, by the task that read them.
    order = ["conv_id", "turn", "role", F.substring("text", 1, 40), F.xxhash64("text"), "_read_by"]
    ordered = (
        rows.withColumn("_read_by", F.spark_partition_id()).repartitionByRange(*order).sortWithinPartitions(*order)
        .drop("_read_by").withColumn("row_id", F.monotonically_increasing_id())
    )
    return materialized(turns.sparkSession, ordered.withColumn("chunk", F.shiftright("row_id", CHUNK_BITS)), "turns")


def chunk_turns(ordered: DataFrame) -> DataFrame:
    """Chunks of the turns from :func:`order_turns`: for each its first row, and a letter for each role and each fault.

    The first fault of a turn counts: b for blank, d for one that repeats an earlier
    role and text of its conversation, t for one without an end mark; - is none.
    """
    text = F.col("text")
    fault = F.when(~text.rlike(f"[^{WHITE}]"), "b").when(~text.rlike(rf"[.!?][{WHITE}]*\z"), "t").otherwise("-")
    initial = F.left("role", F.lit(1))
    rows = ordered.select(
        "conv_id", "chunk", "row_id", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        fault.alias("fault"), F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("message"),
    )
    firsts = rows.groupBy("conv_id", "message").agg(F.min("row_id").alias("row_id")).select("row_id", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != "b") & F.col("first").isNull(), "d").otherwise(F.col("fault"))
    listed = F.array_sort(F.collect_list(F.struct("row_id", "initial", fault.alias("fault"))))
    return rows.join(firsts, "row_id", "left").groupBy("conv_id", "chunk").agg(listed.alias("rows")).select(
        "conv_id", "chunk", F.col("rows")[0]["row_id"].alias("first_row"),
        F.array_join("rows.initial", "").alias("initials"), F.array_join("rows.fault", "").alias("faults"),
    )


def _settled(chunks: DataFrame) -> DataFrame:
    """``chunks`` with ``behind``, the costs behind their ends, found by fix-up passes."""
    along, at_end = Window.partitionBy("conv_id").orderBy("chunk"), F.lit(list(AT_END))
    unknown = F.lit(None).cast("array<int>")
    rows = chunks.select("*", unknown.alias("behind"), unknown.alias("before"), at_end.alias("wanted"))
    rounds, schema = Rounds(chunks.sparkSession, "fix-up"), rows.schema
    while True:
        fixed = rounds.write(rows.mapInArrow(_fix_chunks, schema))
        rows = fixed.withColumn("wanted", F.when(F.col("last"), at_end).otherwise(F.lead("before").over(along)))
        if rows.where("wanted != behind").isEmpty():
            return fixed.drop("before", "wanted")


def _entered(chunks: DataFrame) -> DataFrame:
    """``chunks`` with ``state``, what stands before each, from what all chunks before it make of the first state."""
    along = Window.partitionBy("conv_id").orderBy("chunk")
    longest = chunks.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    maps = chunks.select("conv_id", "chunk", "initials", "faults", "behind").mapInArrow(
        _state_maps, f"conv_id {dict(chunks.dtypes)['conv_id']}, chunk long, ends array<int>"
    )
    for step in range(longest.bit_length()):  # each step doubles the number of chunks that ``ends`` covers
        before = F.lag("ends", 2**step).over(along)
        maps = maps.withColumn("_before", before).withColumn(
            "ends", F.coalesce(F.transform("_before", lambda state: F.col("ends")[state]), "ends")
        )
    states = maps.select("chunk", F.col("conv_id").alias("_conv"), F.coalesce(F.lag("ends").over(along)[0], F.lit(NOTHING)).alias("state"))
    same = (chunks["chunk"] == states["chunk"]) & chunks["conv_id"].eqNullSafe(states["_conv"])
    return chunks.join(states, same).select(chunks["*"], "state")


def find_edits(chunks: DataFrame) -> DataFrame:
    """The cheapest edits of each chunk from :func:`chunk_turns`, which is read several times: pass a stored table.

    Adds ``edits``, those of its turns joined by commas and written as in
    :func:`cheapest_edits`, and their ``cost``.
    """
    along = Window.partitionBy("conv_id").orderBy("chunk")
    rows = chunks.withColumn("last", F.lead("chunk").over(along).isNull()).withColumn("whole", F.col("last") & F.lag("chunk").over(along).isNull())
    parts = rows.where(~F.col("whole")).drop("whole")
    whole = rows.where("whole").drop("whole").select("*", F.lit(list(AT_END)).alias("behind"), F.lit(NOTHING).alias("state"))
    ready = whole if parts.isEmpty() else whole.unionByName(_entered(_settled(parts)))
    schema = ", ".join(f"{name} {kind}" for name, kind in [*rows.drop("whole").dtypes, ("edits", "string"), ("cost", "long")])
    return ready.mapInArrow(_trace_chunks, schema)


def apply_edits(ordered: DataFrame, edited: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, row_id, place, edit, role and text, in order of row_id and place.

    An inserted turn has an empty text and the ``row_id`` of a neighbour.
    """
    edits = edited.select("first_row", F.posexplode(F.split("edits", ",")).alias("at", "row_edits"))
    edits = edits.select((F.col("first_row") + F.col("at")).alias("row_id"), "row_edits")
    turns = ordered.join(edits, "row_id").select("conv_id", "row_id", "role", "text", F.posexplode(F.split("row_edits", "")).alias("place", "edit"))
    edit = F.col("edit")
    role = F.when(F.lower(edit) == "u", "user").when(F.lower(edit) == "a", "assistant").otherwise(F.col("role"))
    text = F.when(edit.isin("u", "a"), "").otherwise(F.col("text"))
    return turns.where(edit.isin("u", "a", "U", "A", "K")).select("conv_id", "row_id", "place", "edit", role.alias("role"), text.alias("text"))


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, for batches in which its turns follow one another."""
    conversation, digest, schema = None, None, None
    for batch in batches:
        done = []
        schema = pa.schema([batch.schema.field("conv_id"), ("repaired_sha256", pa.string())])
        for conv_id, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text")), strict=True):
            line = f"{role}:{text}".encode()
            if digest is None or conv_id != conversation:
                if digest is not None:
                    done.append({"conv_id": conversation, "repaired_sha256": digest.hexdigest()})
                conversation, digest = conv_id, hashlib.sha256(line)
            else:
                digest.update(b"\n" + line)
        yield pa.RecordBatch.from_pylist(done, schema)
    if digest is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": conversation, "repaired_sha256": digest.hexdigest()}], schema)


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the hash of each conversation's ``role:text`` lines, read as a stream in order."""
    streamed = repaired.select("conv_id", "row_id", "place", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "row_id", "place")
    return streamed.mapInArrow(_hash_in_order, f"conv_id {dict(repaired.dtypes)['conv_id']}, repaired_sha256 string")

"""Repair the turn structure of conversations with the cheapest edits.

A chat template needs an optional system turn and then user and assistant turns in pairs.
Every row of a damaged conversation is kept, given another role or deleted, and empty turns
may be inserted. A dynamic program walks over the rows with one best edit script for each
turn that may come next. Scripts are linked nodes, so those with a common beginning share it.
Each node knows its ancestors 1, 2, 4, ... edits back and a rolling hash of its script; of two
equally cheap scripts the alphabetically first one is found by a search for their longest common
prefix. Equal prefixes share one node, which tells a true match from a hash collision.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.workspace import cut_lineage

SPACE = " \t\n\x0b\f\r"
KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# What stands before the next turn: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEEDED = (USER, USER, ASSISTANT, USER)  # the turn that a new or renamed row becomes
ROLES = {USER: "user", ASSISTANT: "assistant"}
PAIRS = {"su", "ua", "au"}

BASE, PRIME = 0x2545F4914F6CDD1D, (1 << 61) - 1
BATCH_EDITS = 50_000
EDIT = "conv_id {conv}, step long, edit string, row long, new_role string, fault string, misplaced boolean, cost int"


class Scripts:
    """Edit scripts as nodes of a tree: each adds one edit to the script of its parent."""

    def __init__(self) -> None:
        self.edits, self.depths, self.hashes, self.up = [""], [0], [0], [[]]

    def add(self, parent: int, edit: str) -> int:
        up = [parent]
        while len(self.up[up[-1]]) >= len(up):
            up.append(self.up[up[-1]][len(up) - 1])
        self.edits.append(edit)
        self.depths.append(self.depths[parent] + 1)
        self.hashes.append((self.hashes[parent] * BASE + ord(edit)) % PRIME)
        self.up.append(up)
        return len(self.up) - 1

    def spell(self, node: int) -> str:
        edits = []
        while node:
            edits.append(self.edits[node])
            node = self.up[node][0]
        return "".join(reversed(edits))

    def ancestor(self, node: int, depth: int) -> int:
        while self.depths[node] > depth:
            node = self.up[node][(self.depths[node] - depth).bit_length() - 1]
        return node

    def first(self, a: int, b: int) -> int:
        """The alphabetically first of two scripts."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self.ancestor(a, depth), self.ancestor(b, depth)
        if x == y:
            return a if self.depths[a] == depth else b
        for k in reversed(range(len(self.up[x]))):
            if k < len(self.up[x]) and self.hashes[self.up[x][k]] != self.hashes[self.up[y][k]]:
                x, y = self.up[x][k], self.up[y][k]
        if self.up[x][0] != self.up[y][0] or self.edits[x] == self.edits[y]:  # equal hashes of different scripts
            return min(a, b, key=self.spell)
        return a if self.edits[x] < self.edits[y] else b


def cheapest_script(rows: list[tuple[str, str | None]]) -> str:
    """The edits that repair a conversation of ``(role, fault)`` rows, one letter each."""
    scripts = Scripts()
    best: dict[int, tuple[int, int]] = {NOTHING: (0, 0)}

    def offer(to: dict[int, tuple[int, int]], state: int, cost: int, parent: int, edit: str) -> None:
        if state in to and to[state][0] < cost:
            return
        node = scripts.add(parent, edit)
        if state in to and to[state][0] == cost:
            node = scripts.first(to[state][1], node)
        to[state] = (cost, node)

    def insert() -> None:
        pending = set(best)
        while pending:  # the cheapest first: its script is final, as an insertion is never free
            state = min(pending, key=lambda s: best[s][0])
            pending.remove(state)
            if NEEDED[state] not in best:
                pending.add(NEEDED[state])
            offer(best, NEEDED[state], best[state][0] + INSERT_COST, best[state][1], INSERT)

    for role, fault in rows:
        insert()
        after: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(after, state, cost + DELETE_COST, node, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            stays = cost + (TRUNCATED_COST if fault else 0)
            kept = FOLLOWS.get(role[:1], {}).get(state)
            if kept is not None:
                offer(after, kept, stays, node, KEEP)
            offer(after, NEEDED[state], stays + RENAME_COST, node, RENAME)
        best = after
    insert()
    ends = [best[state] for state in (NOTHING, ASSISTANT) if state in best]
    least = min(cost for cost, _ in ends)
    nodes = [node for cost, node in ends if cost == least]
    return scripts.spell(nodes[0] if len(nodes) == 1 else scripts.first(*nodes))


def edited_rows(rows: list[tuple[int, str, str | None]]) -> Iterator[tuple]:
    """Follow the cheapest script of one conversation (``row, role, fault``) edit by edit."""
    state, at = NOTHING, 0
    for step, edit in enumerate(cheapest_script([r[1:] for r in rows])):
        if edit == INSERT:
            state = NEEDED[state]
            yield step, edit, None, ROLES[state], None, False, INSERT_COST
            continue
        row, role, fault = rows[at]
        misplaced = at > 0 and rows[at - 1][1][:1] + role[:1] not in PAIRS
        at += 1
        truncated = TRUNCATED_COST if fault == "truncated" else 0
        if edit == DELETE:
            yield step, edit, row, role, fault, misplaced, DELETE_COST
        elif edit == KEEP:
            state = FOLLOWS[role[0]][state]
            yield step, edit, row, role, fault, misplaced, truncated
        else:
            state = NEEDED[state]
            yield step, edit, row, ROLES[state], fault, misplaced, RENAME_COST + truncated


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """List the edits that give every conversation a valid turn structure at the least cost.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are ignored. Rows go by
    turn, null turns first; equal turns go by role and then by a digest of role and text, so reruns agree. A row's
    ``fault`` is ``blank`` (no text but white space), ``duplicate`` (role and text came before
    in the conversation), ``truncated`` (the text ends without ``.``, ``!`` or ``?``) or null.
    Blank and duplicate rows are always deleted. A null role or text counts as empty, and a
    null ``conv_id`` is a conversation of its own. An empty table gives an empty result.

    Returns one row per edit: ``conv_id, step`` (from 0), ``edit`` (K keeps, R gives another
    role, D deletes, I inserts an empty turn), ``turn, role, text`` after the edit, ``fault``,
    ``misplaced`` (whether the row's role could not follow the role of the row before it) and ``cost``. All rows but the deleted ones,
    by step, are the repaired conversation.

    Texts stay spread over all tasks. A script depends on every row of its conversation, so
    these meet in one task, but only as a role, a fault and a number.
    """
    given = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = cut_lineage(given.withColumn("row", F.monotonically_increasing_id()))
    ending = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    digest = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    light = rows.select("conv_id", "turn", "row", "role", ending.alias("ending"), digest.alias("digest"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "digest", "row"]
    ordered = light.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "row", "role", "ending", "digest")
    schema = EDIT.format(conv=rows.schema["conv_id"].dataType.simpleString())
    names = [part.split()[0] for part in schema.split(", ")]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, types = None, None
        held: list[tuple[int, str, str | None]] = []
        seen: set[str] = set()
        out: list[tuple] = []

        def written() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)

        for batch in batches:
            types = [batch["conv_id"].type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.int32()]
            for own, row, role, ending, digest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != conv:
                    out += ((conv, *edit) for edit in edited_rows(held))
                    conv, held, seen = own, [], set()
                    if len(out) >= BATCH_EDITS:
                        yield written()
                        out = []
                fault = "blank" if not ending else "duplicate" if digest in seen else None if ending in ".!?" else "truncated"
                held.append((row, role, fault))
                seen.add(digest)
        out += ((conv, *edit) for edit in edited_rows(held))
        if out:
            yield written()

    edits = cut_lineage(ordered.mapInArrow(plan, schema))
    shown = ["conv_id", "step", "edit", "turn", F.col("new_role").alias("role"), "text", "fault", "misplaced", "cost"]
    moved = edits.join(rows.select("row", "turn", "text"), "row").select(*shown)
    inserted = edits.where("row is null").withColumns({"turn": F.lit(None).cast(rows.schema["turn"].dataType), "text": F.lit("")})
    return moved.unionByName(inserted.select(*shown))


def repair_report(edits: DataFrame) -> DataFrame:
    """What :func:`repair_conversations` found, per conversation.

    ``gaps`` counts the turn numbers missing between the first and the last one (null turns
    are ignored); ``blank, duplicate, truncated`` count rows by fault; ``illegal`` counts
    misplaced rows; ``cost`` adds up the edits.
    """
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = [F.count_if(F.col("fault").eqNullSafe(f)).alias(f) for f in ("blank", "duplicate", "truncated")]
    return edits.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *faults, F.count_if("misplaced").alias("illegal"), F.sum("cost").cast("long").alias("cost")
    )

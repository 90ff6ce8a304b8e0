"""Repair of damaged conversations with the fewest and cheapest edits.

A conversation should be a system message, if any, and then messages of user
and assistant in turn, the assistant having the last word. An edit keeps,
deletes or relabels a message, or inserts an empty one.

Repairing is finding the lightest derivation: an item says that the messages up
to some place are repaired and who spoke last; from an item and the next message
follow further items, each for the price of an edit. Items are taken from an
agenda in order of their cost, then of their edits. No item can lead to a
lighter one, so the first derivation of an item to be taken is its lightest.

Long conversations are derived in parts of limited size, for each speaker that
a part may follow. The parts' results are deductions too, by which a second
agenda derives the whole. So no task needs all messages of a conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain, count, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.session import shared_dir

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping is free, and a truncated message adds its own if it stays
_START, _SYSTEM, _USER, _ASSISTANT = "", "s", "u", "a"  # who spoke last
_NEXT = {_START: "user", _SYSTEM: "user", _USER: "assistant", _ASSISTANT: "user"}
_CLOSING = {_START: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}  # messages to insert at the end
FAULTS = ["blank", "duplicate", "truncated"]
_LEGAL = {"su", "ua", "au"}
_PART_TURNS, _PART_CHARS = 512, 1 << 20

_BLANK, _MARKS = " \t\n\v\f\r", (".", "!", "?")
_MESSAGES = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string()), ("fault", pa.string())]))
_WAYS = pa.list_(pa.struct([("entry", pa.string()), ("exit", pa.string()), ("cost", pa.int64()), ("audit", pa.string()), ("rank", pa.int64())]))


def lightest(axiom: tuple, deduce: Callable[[tuple], Iterable[tuple[tuple, int, str]]]) -> Iterator[tuple[tuple, int, str]]:
    """Items that follow from ``axiom``, each with the cost and the edits of its lightest derivation, lightest first.

    ``deduce`` gives what follows from an item, with the cost and edits that adds.
    """
    agenda, final = [(0, "", axiom)], set()
    while agenda:
        cost, audit, item = heappop(agenda)
        if item not in final:
            final.add(item)
            yield item, cost, audit
            for conclusion, price, edits in deduce(item):
                if conclusion not in final:
                    heappush(agenda, (cost + price, audit + edits, conclusion))


def ways(turns: list[tuple[str, str]], entry: str) -> dict[str, tuple[int, str]]:
    """The lightest repairs of some messages (role and fault of each) that follow speaker ``entry``, by the last speaker.

    Messages are inserted before others only, so that all ways have one edit
    other than an insertion at their end.
    """
    def deduce(item: tuple[int, str]) -> Iterator[tuple[tuple, int, str]]:
        at, last = item
        if at < len(turns):
            (role, fault), due = turns[at], _NEXT[last][0]
            yield (at + 1, last), DELETE, "D"
            yield (at, due), INSERT, "I"
            if fault not in ("blank", "duplicate"):
                more = TRUNCATED if fault == "truncated" else 0
                yield (at + 1, due), RELABEL + more, "R"
                if role[:1] == due or role[:1] == _SYSTEM and last == _START:
                    yield (at + 1, role[:1]), more, "K"

    return {last: (cost, audit) for (at, last), cost, audit in lightest((0, entry), deduce) if at == len(turns)}


def choose_ways(parts: list[list[dict]]) -> tuple[list[dict], int]:
    """The way through each part that together are lightest, and the messages to insert at the end.

    A way has ``entry``, ``exit``, ``cost`` and ``rank``, its place among the edits of its
    part's ways in alphabetical order.
    """
    def deduce(item: tuple[int, str]) -> Iterator[tuple[tuple, int, str]]:
        at, last = item
        if at < len(parts):
            for way in parts[at]:
                if way["entry"] == last:
                    yield (at + 1, way["exit"]), way["cost"], chr(way["rank"])
        elif at == len(parts):
            yield (at + 1, ""), _CLOSING[last] * INSERT, ""

    ranks = next(audit for (at, _), _, audit in lightest((0, _START), deduce) if at > len(parts))
    chosen, last = [], _START
    for part, rank in zip(parts, ranks):
        chosen.append(next(way for way in part if way["entry"] == last and way["rank"] == ord(rank)))
        last = chosen[-1]["exit"]
    return chosen, _CLOSING[last]


def repaired(turns: list[dict], entry: str, audit: str) -> list[dict]:
    """The messages after the edits, given the speaker before them."""
    out, last, left = [], entry, iter(turns)
    for edit in audit:
        role, text = _NEXT[last], ""
        if edit != "I":
            turn = next(left)
            if edit == "D":
                continue
            role, text = turn["role"] if edit == "K" else role, turn["text"]
        out.append({"role": role, "text": text})
        last = role[0]
    return out


def _illegal(roles: Iterable[str]) -> int:
    initials = [role[:1] for role in roles]
    return sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:]))


def _rows(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 100)):
        yield pa.RecordBatch.from_pylist(some, schema)


def _columns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))


def _parts_of(turns: Iterator[tuple]) -> Iterator[tuple[list[dict], bool]]:
    """Cut a conversation's sorted messages (id, place, role, text, whether seen earlier) into parts, and say which is the last."""
    part, chars, before = [], 0, None
    for turn in turns:
        _, _, role, text, again = turn
        if part and (len(part) == _PART_TURNS or chars > _PART_CHARS):
            yield part, False
            part, chars = [], 0
        bare = text.rstrip(_BLANK)
        fault = "blank" if not bare else "duplicate" if again or turn == before else None if bare.endswith(_MARKS) else "truncated"
        part.append({"role": role, "text": text, "fault": fault})
        chars, before = chars + len(text), turn
    yield part, True


def repair(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Repair all conversations; a row per part of one, in the order of ``part``.

    ``turns`` has ``conv_id``, ``turn`` (its place), ``role`` and ``text``; messages with the same
    place go by role and text. Null places come first, and null roles and texts
    are empty. Messages without an id are one conversation.

    A part has the repaired ``messages`` (role and text), the ``audit`` of its edits
    (K keep, R relabel, D delete, I insert), their ``cost``, and what was wrong: messages that are
    ``blank``, ``duplicate`` (same role and text as an earlier one) or ``truncated``
    (without an end mark), and ``illegal`` successions of speakers. Of several
    faults of a message the first counts.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    content = F.sha2(F.concat_ws(":", "role", "text"), 256)
    seen = rows.groupBy("conv_id", content.alias("content")).agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n"))
    repeats = seen.filter("n > 1").select(F.col("conv_id").alias("of"), "content", "first")
    marked = rows.join(repeats, F.col("conv_id").eqNullSafe(F.col("of")) & (content == F.col("content")), "left").select(
        *rows.columns, F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("again"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The parts of each conversation and the lightest ways through them. Those at the ends of a task may go on elsewhere."""
        from pyspark import TaskContext

        number = count(TaskContext.get().partitionId() << 32)
        batches = iter(batches)
        head = next(batches, None)
        if head is None:
            return

        def parts() -> Iterator[dict]:
            waiting, begins = None, False
            for conv_id, own in groupby(_columns(chain([head], batches)), key=lambda row: row[0]):
                if waiting:
                    yield waiting
                for part, last in _parts_of(own):
                    entries = [_START] if begins else _NEXT
                    found = [{"entry": e, "exit": x, "cost": c, "audit": a} for e in entries
                             for x, (c, a) in ways([(t["role"], t["fault"]) for t in part], e).items()]
                    order = {audit: rank for rank, audit in enumerate(sorted({way["audit"] for way in found}))}
                    waiting = {"conv_id": conv_id, "part": next(number), "turns": part, "whole": begins and last,
                               "ways": [way | {"rank": order[way["audit"]]} for way in found]}
                    begins = False
                    if not last:
                        yield waiting
                begins = True
            yield waiting | {"whole": False}

        yield from _rows(parts(), pa.schema([head.schema.field("conv_id"), ("part", pa.int64()), ("turns", _TURNS), ("whole", pa.bool_()), ("ways", _WAYS)]))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ways through conversations of several parts."""
        def found() -> Iterator[dict]:
            for _, own in groupby(_columns(batches), key=lambda row: row[0]):
                numbers, parts, firsts, lasts = zip(*(row[1:] for row in own))
                chosen, closing = choose_ways(parts)
                for k, (number, way) in enumerate(zip(numbers, chosen)):
                    yield {"part": number, "entry": way["entry"], "exit": way["exit"], "closing": closing if number == numbers[-1] else 0,
                           "joint": _illegal([lasts[k - 1], firsts[k]]) if k else 0}

        yield from _rows(found(), pa.schema([("part", pa.int64()), ("entry", pa.string()), ("exit", pa.string()), ("closing", pa.int64()), ("joint", pa.int64())]))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edited() -> Iterator[dict]:
            for conv_id, part, turns, ways, entry, leaves, closing, joint in _columns(batches):
                if entry is None:
                    (way,), closing = choose_ways([ways])
                else:
                    way = next(way for way in ways if (way["entry"], way["exit"]) == (entry, leaves))
                audit, faults = way["audit"] + "I" * closing, [turn["fault"] for turn in turns]
                yield {"conv_id": conv_id, "part": part, "messages": repaired(turns, way["entry"], audit), "audit": audit,
                       "cost": way["cost"] + closing * INSERT, **{fault: faults.count(fault) for fault in FAULTS},
                       "illegal": (joint or 0) + _illegal(turn["role"] for turn in turns)}

        batches = iter(batches)
        head = next(batches, None)
        if head is not None:
            batches = chain([head], batches)
            numbers = [(name, pa.int64()) for name in ("cost", *FAULTS, "illegal")]
            yield from _rows(edited(), pa.schema([head.schema.field("conv_id"), ("part", pa.int64()), ("messages", _MESSAGES), ("audit", pa.string()), *numbers]))

    place = shared_dir(spark, "conversation-parts")
    way, order = "entry string, exit string, cost long, audit string, rank long", ["conv_id", "turn", "role", "text"]
    schema = f"conv_id {id_type}, part long, turns array<struct<role string, text string, fault string>>, whole boolean, ways array<struct<{way}>>"
    marked.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, schema).write.parquet(place)
    parts = spark.read.schema(schema).parquet(place)
    ends = parts.filter("NOT whole").select(
        "conv_id", "part", F.transform("ways", lambda way: way.dropFields("audit")).alias("ways"), F.left(F.get("turns", F.lit(0))["role"], F.lit(1)).alias("first"),
        F.left(F.element_at("turns", -1)["role"], F.lit(1)).alias("last"))
    choices = ends.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        choose, "part long, entry string, exit string, closing long, joint long")
    several = parts.filter("NOT whole").join(choices, "part")
    chosen = [several[c] for c in ("entry", "exit", "closing", "joint")]
    single = parts.filter("whole").select("conv_id", "part", "turns", "ways", *(F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in (
        "entry string", "exit string", "closing long", "joint long")))
    return single.unionByName(several.select("conv_id", "part", "turns", "ways", *chosen)).mapInArrow(
        edit, f"conv_id {id_type}, part long, messages array<struct<role string, text string>>, audit string, cost long, blank long, duplicate long, "
        "truncated long, illegal long")


def report(parts: DataFrame) -> DataFrame:
    """Per conversation: the totals of its repaired ``parts``, the audit of all edits, and the SHA-256 of its messages as lines of ``role:text``."""
    totals = ["cost", *FAULTS, "illegal"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads the parts of a conversation one by one, so that it needn't fit into memory."""
        def reports() -> Iterator[dict]:
            for conv_id, own in groupby(_columns(batches), key=lambda row: row[0]):
                digest, audit, sums, mark = sha256(), [], [0] * len(totals), ""
                for _, _, messages, edits, *numbers in own:
                    audit.append(edits)
                    sums = [a + b for a, b in zip(sums, numbers)]
                    for message in messages:
                        digest.update(f"{mark}{message['role']}:{message['text']}".encode())
                        mark = "\n"
                yield {"conv_id": conv_id, "audit": "".join(audit), "sha256": digest.hexdigest(), **dict(zip(totals, sums))}

        batches = iter(batches)
        head = next(batches, None)
        if head is not None:
            batches = chain([head], batches)
            yield from _rows(reports(), pa.schema([head.schema.field("conv_id"), ("audit", pa.string()), ("sha256", pa.string()), *((t, pa.int64()) for t in totals)]))

    id_type = parts.schema["conv_id"].dataType.simpleString()
    rows = parts.select("conv_id", "part", "messages", "audit", *totals).repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return rows.mapInArrow(add_up, f"conv_id {id_type}, audit string, sha256 string, " + ", ".join(f"{t} long" for t in totals))

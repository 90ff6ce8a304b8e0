"""Records of CSV files whose quoted values may hold line breaks, read by many tasks per file.

Spark's own reader gives such a file to one task, since a line break may lie
inside a value. Here each task gets a part of the file's lines. A first pass
finds out which parts start inside a quoted value; the second joins the lines
of each record. A record belongs to the part in which it starts.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Part = tuple[int, int]  # hash of the file's path, first byte

_IN = r'[^"]*+(?:""[^"]*+)*+'  # the inside of a quoted value
_OPENS = rf'(?:(?:"{_IN}"[^,]*+|[^",][^,]*+|),)*+"{_IN}'
_OPENED = re.compile(_OPENS)
_STILL_OPEN = re.compile(rf'{_IN}(?:"[^,]*+,{_OPENS})?')


def ends_inside(line: str, inside: bool) -> bool:
    """Whether ``line`` ends inside a quoted value, if it starts ``inside`` one or not."""
    return (_STILL_OPEN if inside else _OPENED).fullmatch(line) is not None


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a file or folder, in order, with the part of the file they come from."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Part, pa.Array]]:
    """The lines of each batch by the part they belong to."""
    for batch in batches:
        file, block = batch.column("file").to_numpy(), batch.column("block").to_numpy()
        cuts = np.flatnonzero((np.diff(file) != 0) | (np.diff(block) != 0)) + 1
        for a, b in pairwise([0, *cuts.tolist(), len(batch)] if len(batch) else []):
            yield (int(file[a]), int(block[a])), batch.column("value").slice(a, b - a)


def _part_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each part ends inside a value, if it starts outside and if it starts inside one."""
    ends: dict[Part, list[bool]] = {}
    for part, lines in _runs(batches):
        state = ends.setdefault(part, [False, True])
        for line in lines.filter(pc.match_substring(lines, '"')).to_pylist():
            state[:] = [ends_inside(line, s) for s in state]
    rows = [(*part, *state) for part, state in ends.items()]
    yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
        (pa.int64(), pa.int64(), pa.bool_(), pa.bool_()))], ["file", "block", "outside", "inside"])


def _first_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of parts that start inside a value: their lines up to the end of that record."""
    found: dict[Part, list[str]] = {}
    ended = set()
    for part, lines in _runs(batches):
        if part not in ended:
            for line in lines.to_pylist():
                found.setdefault(part, []).append(line)
                if not ends_inside(line, True):
                    ended.add(part)
                    break
    for part, lines in found.items():
        yield pa.RecordBatch.from_pylist([{"file": part[0], "block": part[1], "rest": "\n".join(lines), "ended": part in ended}])


def split_values(lines: DataFrame) -> dict[Part, tuple[bool, str | None]]:
    """For each part of the files: does it start inside a value, and what ends its last record in the parts after it.

    The driver gets one row per part, and the lines of records that cross from one part to the next.
    """
    quoted = lines.withColumn("value", F.when(F.contains("value", F.lit('"')), F.col("value")).otherwise(""))
    parts = sorted(quoted.mapInArrow(_part_ends, "file long, block long, outside boolean, inside boolean").collect())
    starts: dict[Part, bool] = {}
    inside, last = False, None
    for file, block, outside_end, inside_end in parts:
        inside = inside and file == last
        starts[file, block] = inside
        inside, last = (inside_end if inside else outside_end), file
    crossed = [F.struct(F.lit(f).alias("file"), F.lit(b).alias("block")) for (f, b), s in starts.items() if s]
    rests = {}
    if crossed:
        found = lines.filter(F.struct("file", "block").isin(crossed))
        rests = {(r.file, r.block): (r.rest, r.ended) for r in found.mapInArrow(
            _first_ends, "file long, block long, rest string, ended boolean").collect()}
    tails: dict[Part, str | None] = {}
    tail, following = None, None
    for part in reversed(starts):
        tail = tail if part[0] == following else None
        tails[part] = tail
        rest, ended = rests.get(part, (None, True))
        tail, following = rest if ended or tail is None else f"{rest}\n{tail}", part[0]
    return {part: (starts[part], tails[part]) for part in starts}


def _check_header(record: str, columns: Sequence[str]) -> None:
    names = next(csv.reader([record]))
    same = len(names) == len(columns) and all(
        not n or c.lower() in (n.lower(), f"{n.lower()}{i}") for i, (n, c) in enumerate(zip(names, columns)))
    if not same:
        raise ValueError(f"the header of a CSV file differs from the columns {list(columns)}: {names}")


def joined_records(lines: DataFrame, parts: Mapping[Part, tuple[bool, str | None]], columns: Sequence[str],
                   first: int | None = None) -> DataFrame:
    """One row per record with its part and its place there, without headers and empty lines.

    ``first`` keeps only so many records of each part.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: Part | None = None
        inside = foreign = header = False  # foreign: in a record that began in another part
        before: list[str] = []  # the lines of a record that is still open
        place = 0

        def rows(records: pa.Array) -> Iterator[pa.RecordBatch]:
            nonlocal header, place
            records = records.filter(pc.not_equal(pc.utf8_rtrim(records, "\r"), ""))
            if header and len(records):
                _check_header(records[0].as_py().removesuffix("\r"), columns)
                records, header = records.slice(1), False
            if first is not None:
                records = records.slice(0, max(first - place, 0))
            if n := len(records):
                yield pa.RecordBatch.from_arrays([pa.repeat(now[0], n), pa.repeat(now[1], n), pa.array(
                    np.arange(place, place + n)), records], ["file", "block", "place", "record"])
                place += n

        def last() -> Iterator[pa.RecordBatch]:
            if before:
                rest = parts[now][1]
                yield from rows(pa.array(["\n".join(before if rest is None else [*before, rest])]))

        for part, texts in _runs(batches):
            if part != now:
                yield from last()
                if part not in parts:
                    raise RuntimeError("Spark split the CSV files anew between two passes; set spark.sql.files.minPartitionNum")
                now, before, header, place = part, [], part[1] == 0, 0
                inside = foreign = parts[part][0]
            quoted = np.flatnonzero(pc.match_substring(texts, '"').to_numpy(zero_copy_only=False)).tolist()
            states = [inside]
            for line in texts.take(pa.array(quoted, pa.int64())).to_pylist():
                states.append(ends_inside(line, states[-1]))
            inside = states[-1]
            if not any(states):
                yield from rows(texts)
                continue
            still_open = np.repeat(states, np.diff([0, *quoted, len(texts)])).tolist()
            out = []
            for line, is_open in zip(texts.to_pylist(), still_open):
                if not foreign:
                    before.append(line)
                if not is_open:
                    if before:
                        out.append("\n".join(before))
                    before, foreign = [], False
            yield from rows(pa.array(out, pa.string()))
        yield from last()

    return lines.mapInArrow(join, "file long, block long, place long, record string")


def header_columns(spark: SparkSession, lines: DataFrame, options: Mapping[str, str]) -> list[str]:
    """Spark's names for the columns of the first record, of which only the first lines are read."""
    header: list[str] = []
    for row in lines.filter("value != ''").take(1000):
        header.append(row["value"].removesuffix("\r"))
        if not ends_inside("\n".join(header), False):
            break
    return spark.read.options(**options).csv(spark.sparkContext.parallelize(["\n".join(header)], 1)).columns if header else []


def csv_records(spark: SparkSession, path: str, options: Mapping[str, str], first: int | None = None,
                corrupt: str | None = None) -> DataFrame:
    """The records of a CSV file or folder: a struct ``_at`` of ``file``, ``block`` and ``place``, then the text columns.

    Lines end with a line feed, or a carriage return and a line feed, read as a line feed. With
    ``corrupt``, a column of that name holds the records that don't fit the
    header. All of Spark's options for reading CSV apply, but for those on line ends.
    """
    lines = file_lines(spark, path)
    columns = header_columns(spark, lines, options)
    if not columns:
        return spark.createDataFrame([], "_at struct<file: bigint, block: bigint, place: bigint>")
    top = lines.select("value").first()
    records = joined_records(lines, split_values(lines), columns, first)
    record = F.regexp_replace("record", r"\r(?=\n|\z)", "") if top["value"].endswith("\r") else F.col("record")
    names = [*columns, *([corrupt] if corrupt else [])]
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in names)
    options = {**options, **({"columnNameOfCorruptRecord": corrupt} if corrupt else {})}
    parsed = records.select(F.struct("file", "block", "place").alias("_at"), F.from_csv(record, schema, options).alias("_r"))
    return parsed.select("_at", *[F.col("_r").getField(c).alias(c) for c in names])

"""Packing tokenized documents into fixed-length training sequences."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.llm.tokenizer import TokenizerFile, encoder
from supplyline.session import shared_dir

# A piece of a document in a sequence. ``token_ids`` holds little-endian unsigned 32-bit ids.
PIECE = "doc_id {id}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
_MERGED = 1 << 62  # sequence ids of merged leftovers start here


class _Window:
    __slots__ = ("free", "number", "pieces")

    def __init__(self, free: int, number: int):
        self.free, self.number, self.pieces = free, number, []


class _Rows:
    """Collects piece rows and hands them on in Arrow batches of bounded size."""

    def __init__(self, schema: pa.Schema, limit: int = 4 << 20):
        self.schema, self.limit, self.rows, self.size = schema, limit, [], 0

    def add(self, *row) -> None:
        self.rows.append(row)
        self.size += len(row[6]) + 64

    def full(self) -> bool:
        return self.size > self.limit

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[] for _ in self.schema]
        self.rows, self.size = [], 0
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, self.schema)], schema=self.schema)


def pack(spark: SparkSession, docs: DataFrame, tokenizer_path: str, window: int = 2048, open_windows: int = 64,
         end_id: int = 1, merge_pieces: int = 20_000) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens by bounded-space best fit.

    A document's tokens are its text's ids followed by ``end_id``. Each task
    keeps ``open_windows`` windows open. Whole windows are cut off long
    documents; the rest goes into the open window that it fills best. If it
    fits into none, the fullest is closed and a new one opened. Windows still
    open at the end of a task are leftovers, which far fewer tasks, of about
    ``merge_pieces`` pieces each, merge by cutting pieces at window ends.

    Needs columns ``doc_id`` and ``text``; others are ignored. A null text
    counts as empty and still takes its end id. Repeated rows are packed as
    often as they occur. An empty table gives no rows. Returns one row per
    piece; offsets in a sequence have no gaps. The pieces are stored under the
    session's shared checkpoint folder, so that a lost executor can't change
    the layout of what others have already packed.
    """
    file = spark.sparkContext.broadcast(TokenizerFile(tokenizer_path))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = PIECE.format(id=id_type)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 32
        out = None
        made = 0
        spaces: list[tuple[int, int]] = []  # (free, number) of the open windows, in order
        opened: dict[int, _Window] = {}

        def close(w: _Window, is_open: bool) -> None:
            offset = 0
            for doc, start, ids, total in w.pieces:
                out.add(doc, start, len(ids), total, first + w.number, offset, ids.tobytes(), is_open)
                offset += len(ids)

        for batch in batches:
            if out is None:
                out = _Rows(pa.schema([*_fields(batch.schema.field("doc_id").type), ("open", pa.bool_())]))
            docs_at = 0
            doc_ids = batch.column("doc_id").to_pylist()
            for ids, at in encoder(file).encode(batch.column("text")):
                for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                    doc, own = doc_ids[docs_at], np.append(ids[a:b], np.uint32(end_id))
                    docs_at += 1
                    whole = len(own) // window * window
                    for start in range(0, whole, window):
                        out.add(doc, start, window, len(own), first + made, 0, own[start:start + window].tobytes(), False)
                        made += 1
                    if rest := len(own) - whole:
                        k = bisect_left(spaces, (rest, -1))
                        if k < len(spaces):
                            w = opened[spaces.pop(k)[1]]
                        else:
                            if len(spaces) == open_windows:
                                close(opened.pop(spaces.pop(0)[1]), False)
                            w = opened[made] = _Window(window, made)
                            made += 1
                        w.pieces.append((doc, whole, own[whole:], len(own)))
                        w.free -= rest
                        if w.free:
                            insort(spaces, (w.free, w.number))
                        else:
                            close(opened.pop(w.number), False)
                    if out.full():
                        yield out.take()
        if out is not None:
            for w in opened.values():
                close(w, True)
            yield out.take()

    place = shared_dir(spark, "packed-pieces")
    packed = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(fill, f"{schema}, open boolean")
    packed.write.option("compression", "zstd").partitionBy("open").parquet(place)
    stored = spark.read.schema(f"{schema}, open boolean").parquet(place)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = _MERGED + (TaskContext.get().partitionId() << 32)
        made = used = 0
        for batch in batches:
            out = _Rows(pa.schema(_fields(batch.schema.field("doc_id").type)))
            for row in batch.to_pylist():
                begin, ids = 0, np.frombuffer(row["token_ids"], "<u4")
                while begin < len(ids):
                    piece = ids[begin:begin + window - used]
                    out.add(row["doc_id"], row["start"] + begin, len(piece), row["doc_tokens"], first + made, used, piece.tobytes())
                    begin, used = begin + len(piece), used + len(piece)
                    if used == window:
                        made, used = made + 1, 0
                if out.full():
                    yield out.take()
            yield out.take()

    # Each merging task leaves one window part empty, so it gets many leftovers.
    tasks = 1 + stored.filter("open").count() // merge_pieces
    leftovers = stored.filter("open").drop("open").repartition(tasks, "sequence_id")
    return stored.filter("not open").drop("open").unionByName(leftovers.mapInArrow(merge, schema))


def _fields(id_type: pa.DataType) -> list[tuple[str, pa.DataType]]:
    return [("doc_id", id_type), *((c, pa.int64()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")),
            ("token_ids", pa.binary())]

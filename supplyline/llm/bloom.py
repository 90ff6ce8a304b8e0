"""Bloom filters over 64-bit hashes: built in segments, each by one task, and of a fixed largest size once every task gets them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENT = 1 << 23  # bits of a segment
MOST = (1 << 64) // SEGMENT**2 - 1  # the largest count that goes with a hash
BLOCK = "segment long, bits binary"


def block(parts: list[tuple[int, bytes]]) -> pa.RecordBatch:
    segments, bits = zip(*parts) if parts else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(segments, pa.int64()), pa.array(bits, pa.binary())], ["segment", "bits"])


def places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each hash in its segment."""
    return (hashes % np.uint64(SEGMENT)).astype(np.int64), (hashes // np.uint64(SEGMENT) % np.uint64(SEGMENT)).astype(np.int64)


def segment_of(hashes: np.ndarray, segments: int) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % segments


def by_segment(hashes: np.ndarray, segments: int, counts: np.ndarray | None = None) -> pa.RecordBatch:
    """A row for each segment with its hashes, in the order given. With ``counts``, each takes the place of its hash's upper bits."""
    segment = segment_of(hashes, segments)
    if counts is not None:
        hashes = hashes % np.uint64(SEGMENT**2) + np.minimum(counts, MOST).astype(np.uint64) * np.uint64(SEGMENT**2)
    order = np.argsort(segment, kind="stable")
    found, starts = np.unique(segment[order], return_index=True)
    return block([(s, part.tobytes()) for s, part in zip(found.tolist(), np.split(hashes[order], starts[1:]))])


def dealt(blocks: DataFrame) -> DataFrame:
    """Bring each segment's rows together, for ``parts_by_segment``."""
    return blocks.repartition("segment").sortWithinPartitions("segment")


def parts_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[bytes]]]:
    parts = (part for batch in batches for part in zip(*(c.to_pylist() for c in batch.columns)))
    return ((s, (bits for _, bits in group)) for s, group in groupby(parts, lambda part: part[0]))


@dataclass
class Filter:
    """Holds every hash that was put in, and few others."""

    segments: int  # as built; ``bits`` may have fewer rows, with several segments in each
    bits: np.ndarray

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        row = segment_of(hashes, self.segments) % len(self.bits)
        first, second = (self.bits[row, place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 for place in places(hashes))
        return first & second == 1


def gather(built: DataFrame, segments: int, max_mb: int) -> Filter:
    """A filter from the packed bits of its segments. Beyond ``max_mb``, segments are laid over one another."""
    kept = min(segments, max_mb * 8 * (1 << 20) // SEGMENT)

    def lay_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, parts in parts_by_segment(batches):
            bits = np.zeros(SEGMENT // 8, np.uint8)
            for part in parts:
                bits |= np.frombuffer(part, np.uint8)
            yield block([(segment, bits.tobytes())])

    if segments > kept:
        built = dealt(built.selectExpr(f"segment % {kept} AS segment", "bits")).mapInArrow(lay_over, BLOCK)
    bits = np.zeros((kept, SEGMENT // 8), np.uint8)
    for row in built.collect():
        bits[row.segment] = np.frombuffer(row.bits, np.uint8)
    return Filter(segments, bits)

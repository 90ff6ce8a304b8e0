"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.operators.components import connected_components
from supplyline.session import ensure_lineage_checkpoints

BITS = 64
SEED = 42
_CHUNK = 1 << 14, 1 << 19  # least and most node pairs handled at once


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """64-bit SimHash of a text's word shingles: a bit is set if more than half of their hashes set it.

    Words are split at ASCII white space after lower-casing A-Z. A text of
    fewer words is one shingle; a text without words has fingerprint zero.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends]
    size = min(shingle_words, len(words))
    hashes = np.array(
        [xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[size - 1:])], "<u8"
    )
    set_bits = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def _rotations(max_bits: int) -> list[tuple[int, list[int], list[int]]]:
    """Per rotation of the bit blocks: its offset, the depth at which each block ends, the bits that may differ by then.

    The bits are cut into one block more than may differ. If two fingerprints
    differ in at most ``max_bits`` bits, then in some rotation the first k
    blocks together differ in at most their share of them, rounded down, for
    every k; the first block is then equal. So each rotation's trie can be
    searched with that small budget at each depth and no pair is lost.
    """
    blocks = max_bits + 1
    widths = [BITS // blocks + (k < BITS % blocks) for k in range(blocks)]
    return [
        (sum(widths[:r]), list(accumulate(widths[r:] + widths[:r])), [(k + 1) * max_bits // blocks for k in range(blocks)])
        for r in range(blocks)
    ]


def trie_pairs(values: np.ndarray, ends: list[int], budgets: list[int], max_bits: int,
               settled: Callable | None = None) -> Iterator[tuple]:
    """Self-join of sorted distinct 64-bit values: arrays of positions (i, j) that differ in at most ``max_bits`` bits.

    A trie node is a range of the sorted values with a common prefix. Pairs of
    nodes descend together, bit by bit, and carry the number of differing bits;
    a pair is dropped once that exceeds the budget of its depth. Only pairs
    that agree in the whole first block are searched. ``settled`` may tell for
    arrays of node pairs, given as their ranges, which need no further search.
    """
    first = values >> np.uint64(BITS - ends[0])
    cuts = np.flatnonzero(np.diff(first)) + 1
    lo, hi = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(values)]])
    roots = hi - lo > 1
    stack = [(ends[0], lo[roots], hi[roots], lo[roots], hi[roots], np.zeros(roots.sum(), np.int64))]
    ones: dict[int, np.ndarray] = {}
    chunk = min(max(len(values), _CHUNK[0]), _CHUNK[1])
    while stack:
        depth, alo, ahi, blo, bhi, errors = stack.pop()
        if len(alo) > chunk:  # bounds the pairs held at once: descend with one half first
            half = len(alo) // 2
            stack += [(depth, *(x[s] for x in (alo, ahi, blo, bhi, errors))) for s in (slice(half, None), slice(half))]
            continue
        if settled:
            open_ = ~settled(alo, ahi, blo, bhi)
            alo, ahi, blo, bhi, errors = (x[open_] for x in (alo, ahi, blo, bhi, errors))
        single = (ahi - alo == 1) & (bhi - blo == 1)
        if single.any():
            i, j = alo[single], blo[single]
            near = np.bitwise_count(values[i] ^ values[j]) <= max_bits
            yield i[near], j[near]
            alo, ahi, blo, bhi, errors = (x[~single] for x in (alo, ahi, blo, bhi, errors))
        if not len(alo) or depth == BITS:
            continue
        if depth not in ones:  # how many values before a position have this bit set
            bit = (values >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate([[0], np.cumsum(bit, dtype=np.int64)])
        count = ones[depth]
        amid, bmid = ahi - (count[ahi] - count[alo]), bhi - (count[bhi] - count[blo])
        pair = alo != blo  # a node paired with itself needs its two children crossed only once
        children = [
            (alo, amid, blo, bmid, errors), (amid, ahi, bmid, bhi, errors), (alo, amid, bmid, bhi, errors + 1),
            (amid[pair], ahi[pair], blo[pair], bmid[pair], errors[pair] + 1),
        ]
        alo, ahi, blo, bhi, errors = (np.concatenate(x) for x in zip(*children))
        budget = budgets[next(k for k, end in enumerate(ends) if depth < end)]
        keep = (ahi > alo) & (bhi > blo) & (errors <= budget) & ~((alo == blo) & (ahi - alo == 1))
        stack.append((depth + 1, *(x[keep] for x in (alo, ahi, blo, bhi, errors))))


class _Forest:
    """Union-find that keeps only the links that join two groups."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.group, self.changes = self.root, self.root  # as of the last look: groups, and how often they change up to a position
        self.asked, self.linked = n, False  # so that the first question looks

    def joined(self, alo: np.ndarray, ahi: np.ndarray, blo: np.ndarray, bhi: np.ndarray) -> np.ndarray:
        """Which pairs of ranges lie in one group as a whole. Looks anew once per as many pairs as there are members."""
        if not self.linked:
            return np.zeros(len(alo), bool)
        self.asked += len(alo)
        if self.asked > len(self.root):
            self._flatten()
            self.asked, self.group = 0, self.root.copy()
            self.changes = np.concatenate([[0], np.cumsum(self.group[1:] != self.group[:-1])])
        group, changes = self.group, self.changes
        return (group[alo] == group[blo]) & (changes[alo] == changes[ahi - 1]) & (changes[blo] == changes[bhi - 1])

    def _flatten(self) -> None:
        while not np.array_equal(flat := self.root[self.root], self.root):
            self.root = flat

    def _find(self, i: int) -> int:
        root = self.root
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def add(self, i: np.ndarray, j: np.ndarray) -> list[tuple[int, int]]:
        self._flatten()
        new = self.root[i] != self.root[j]
        links = []
        for a, b in zip(i[new].tolist(), j[new].tolist()):
            x, y = self._find(a), self._find(b)
            if x != y:
                self.root[max(x, y)] = min(x, y)
                links.append((a, b))
        self.linked |= bool(links)
        return links


def spanning_links(values: np.ndarray, ends: list[int], budgets: list[int], max_bits: int) -> Iterator[tuple]:
    """Links that join the same groups as all pairs of ``trie_pairs``, without visiting most pairs of a large group.

    Near neighbours in sorted order are linked first. That turns most nodes
    within a large group into parts of one group, which need no search among
    themselves.
    """
    forest = _Forest(len(values))
    at = np.flatnonzero(np.bitwise_count(values[1:] ^ values[:-1]) <= max_bits)
    if links := forest.add(at, at + 1):
        yield tuple(np.array(links).T)
    for i, j in trie_pairs(values, ends, budgets, max_bits, forest.joined):
        if links := forest.add(i, j):
            yield tuple(np.array(links).T)


def near_links(classes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` (ids) that connect all fingerprints at ``max_bits`` or fewer differing bits.

    ``classes`` has one row per distinct fingerprint: ``id`` and ``fingerprint``
    (both long). Groups of many near fingerprints give a spanning set of links
    per task, not all pairs.
    """
    rotations = _rotations(max_bits)
    turned = [
        F.struct(
            F.lit(r).alias("rotation"),
            (F.shiftleft("fingerprint", at).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - at)) if at
             else F.col("fingerprint")).alias("bits"),
        )
        for r, (at, _, _) in enumerate(rotations)
    ]
    rows = classes.select("id", F.inline(F.array(*turned)))
    block = F.shiftrightunsigned("bits", BITS - min(ends[0] for _, ends, _ in rotations))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None:
            return
        ids, rotation = table["id"].to_numpy(), table["rotation"].to_numpy()
        bits = table["bits"].to_numpy().view(np.uint64)
        for r, (_, ends, budgets) in enumerate(rotations):
            own = np.flatnonzero(rotation == r)
            own = own[np.argsort(bits[own])]
            for a, b in spanning_links(bits[own], ends, budgets, max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(ids[own[a]]), pa.array(ids[own[b]])], ["a", "b"])

    return rows.repartition("rotation", block).mapInArrow(join, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id reachable by links.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits. Needs ``doc_id`` (integer) and ``text``; other columns
    are ignored. A null or blank text has fingerprint zero and links like any
    other. Repeated rows are returned as often as they occur. A row without id
    gets the component of its fingerprint, or null if no document with an id
    is in it.
    """
    ensure_lineage_checkpoints(spark)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t or "", shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = marked.mapInArrow(prints, "doc_id long, fingerprint long").checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    components = connected_components(near_links(classes.filter("id IS NOT NULL"), max_bits))
    component = F.coalesce("component", "id").alias("component_id")
    found = classes.join(components, F.col("id") == F.col("node"), "left").select("fingerprint", component)
    return marked.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id, whole and with its columns.

    Documents without id are never compared and stay. If an id repeats, all
    its rows stay or go together.
    """
    found = near_duplicates(spark, docs.filter("doc_id IS NOT NULL"), shingle_words, max_bits)
    dropped = found.groupBy("doc_id").agg(F.min("component_id").alias("first")).filter("first < doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)

"""Shared lines and collocations against plain loops, on made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from supplyline.llm import bloom, collocations, lines

SCHEMA = "text string, doc_id long, lang string, n_lines long, keys string"  # the last two clash with names used inside
SPACE = " \t\n\v\f\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def shared(spark):
    """Documents that share lines: copies, other case and white space, short ones, two or many owners, no id, repeated ids."""
    pick = random.Random(5)
    common = ["All rights reserved by us", "all rights RESERVED by us ", "\tsubscribe to our newsletter\r", "short", "ñandú über日本 twenty chars!", "x" * 5000]
    texts = [None, "", "\n\n", *("\n".join(pick.choice([*common, f"only here {k} {pick.random()}"]) for _ in range(pick.randint(1, 9))) for k in range(60))]
    ids = [None, None, *range(50), *range(40, 51)]
    return [(text, doc_id, "en", 7, "x") for text, doc_id in zip(texts, ids)]


@pytest.mark.parametrize("min_docs", [2, 3])
def test_shared_lines(spark, shared, min_docs):
    owners = defaultdict(set)
    for text, doc_id, *_ in shared:
        for line in (text or "").split("\n"):
            owners[lower(line.strip(SPACE))].add(-1 if doc_id is None else doc_id)
    want = Counter()
    for text, doc_id, *_ in shared:
        own = (text or "").split("\n")
        kept = [line for line in own if len(key := lower(line.strip(SPACE))) < 20 or len(owners[key]) < min_docs
                or max(owners[key]) == (-1 if doc_id is None else doc_id)]
        want[doc_id, "\n".join(kept), len(own), len(own) - len(kept)] += 1
    docs = spark.createDataFrame(shared, SCHEMA).repartition(5)
    assert Counter(map(tuple, lines.drop_shared_lines(spark, docs, min_docs=min_docs).collect())) == want
    assert any(dropped for _, _, _, dropped in want)


def test_no_documents_have_no_lines(spark):
    assert lines.drop_shared_lines(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_filter_laid_over_itself_loses_nothing(spark):
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 5000, np.uint64)
    segments = []
    for row in bloom.by_segment(hashes, 7).to_pylist():
        bits = np.zeros(bloom.SEGMENT, bool)
        for place in bloom.places(np.frombuffer(row["bits"], "<u8")):
            bits[place] = True
        segments.append((row["segment"], bytearray(np.packbits(bits).tobytes())))
    found = bloom.gather(spark.createDataFrame(segments, bloom.BLOCK), 7, max_mb=3)
    assert len(found.bits) == 3 and found.holds(hashes).all()
    assert found.holds(hashes + np.uint64(1 << 20)).mean() < 0.01


def collocations_by_loop(rows, max_words, min_count, absorbed_pct, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, max_words + 1):
                for k in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[k:k + size])] += 1
    out = []
    for lang, found in counts.items():
        candidates = {words: a for words, a in found.items() if len(words) > 1 and a >= min_count}
        absorbed = {words[k:k + size] for words, a in candidates.items() for size in range(2, len(words)) for k in range(len(words) - size + 1)
                    if 100 * a >= absorbed_pct * found[words[k:k + size]]}
        scored = []
        for words, a in candidates.items():
            if words not in absorbed:
                score, k = min((2_000_000 * a // (found[words[:k]] + found[words[k:]]), k) for k in range(1, len(words)))
                scored.append((-score, -a, " ".join(words).encode(), found[words[:k]], found[words[k:]]))
        n = sum(a for words, a in found.items() if len(words) == 1)
        out += [(lang, rank, phrase.decode(), -a, left, right, n, -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("max_words", [2, 4])
def test_collocations(spark, max_words):
    pick = random.Random(3)
    words = ["New", "york", "city", "hall", "the", "the", "of", "é", "日本", "a-b", "\x00", "don't"]
    rows = [("".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(pick.randint(0, 300))), pick.choice(["en", "de", None]))
            for _ in range(80)]
    rows += [(None, "en"), ("", None), ("new york city hall " * 50, "en"), (" .,\n", "xx")]
    docs = spark.createDataFrame([(text, k, lang, 0, "x") for k, (text, lang) in enumerate(rows)], SCHEMA).repartition(4)
    found = collocations.find_collocations(spark, docs, max_words=max_words, min_count=5, top=40)
    assert sorted(map(tuple, found.collect())) == collocations_by_loop(rows, max_words, 5, 80, 40)


def test_scores_of_huge_counts_are_exact(spark):
    row = spark.createDataFrame([(9 * 10**12 + 1, [10**13], [10**13 + 7])], "count long, beginnings array<long>, ends array<long>")
    assert row.select(collocations._weakest_cut().alias("cut")).first().cut.score == 2_000_000 * (9 * 10**12 + 1) // (2 * 10**13 + 7)


def test_no_documents_have_no_collocations(spark):
    assert collocations.find_collocations(spark, spark.createDataFrame([], SCHEMA)).collect() == []

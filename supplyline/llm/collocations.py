"""Phrases whose words belong together, by language.

A phrase can be frequent only if all pairs of words in it are. So a first pass
adds up the pairs in counters that several of them may share, and keeps a filter
of the counters that got high enough. A second pass counts words, and phrases
all of whose pairs the filter holds; what it lets through by mistake is counted
exactly and then left out. The filter has a fixed largest size.

The counts then lie in two sorted streams: by their words from first to last,
where each phrase follows its beginnings, and from last to first, where it
follows its ends. Reading a stream once gives each phrase the counts of its
parts on that side and those of the phrases that are one word longer there. The
two streams' results are joined in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyline.llm.bloom import BLOCK, MOST, SEGMENT, Filter, block, by_segment, dealt, gather, parts_by_segment, places
from supplyline.llm.settings import shuffles_dropped, small_batches
from supplyline.llm.words import hashes, mix, phrase_words
from supplyline.session import shared_dir

_SLICE = 1 << 10  # texts handled at once
_BYTES_A_CELL = 8  # a counter for so many bytes of text
_HOT_SHARE = 1000  # words that make up this part of all are hot; so there are at most as many
_SPREAD = 64  # tasks that the phrases beginning or ending with a hot word go to


class _Tokens:
    """The words of some texts as numbers, in order, with the piece of text and the language of each."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.words, text, self.piece, self.word = phrase_words(batch.column("text"))
        coded = batch.column("lang").dictionary_encode()
        self.langs, self.lang = coded.dictionary, coded.indices.to_numpy().astype(np.int64)[text]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Where words begin that have another after them, and hashes of the two with their language."""
        at = np.flatnonzero(self.piece[:-1] == self.piece[1:])
        lang = hashes(pc.binary_join_element_wise("lang", self.langs, " "))[self.lang[at]]
        word = hashes(self.words)[self.word]
        return at, mix(mix(lang * np.uint64(3) + word[at]) * np.uint64(3) + word[at + 1])


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tokens]:
    return (_Tokens(batch.slice(k, _SLICE)) for batch in batches for k in range(0, len(batch), _SLICE))


def _frequent_pairs(texts: DataFrame, min_count: int, max_filter_mb: int) -> Filter:
    """A filter that holds all pairs of words found ``min_count`` times, and few others."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments, enough = 1 + size // (_BYTES_A_CELL * SEGMENT), min(min_count, MOST)

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokens(batches):
            pairs, n = np.unique(tokens.pairs()[1], return_counts=True)
            yield by_segment(pairs, segments, n)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, parts in parts_by_segment(batches):
            counts = np.zeros(SEGMENT)
            for part in parts:
                pairs = np.frombuffer(part, "<u8")
                for place in places(pairs):
                    np.add.at(counts, place, pairs // np.uint64(SEGMENT**2))
            yield block([(segment, np.packbits(counts >= enough).tobytes())])

    return gather(dealt(texts.select("lang", "text").mapInArrow(seen, BLOCK)).mapInArrow(build, BLOCK), segments, max_filter_mb)


def count_phrases(spark: SparkSession, docs: DataFrame, max_words: int = 4, min_count: int = 30, max_filter_mb: int = 32) -> DataFrame:
    """How often each language has each word, and each phrase of up to ``max_words`` words found ``min_count`` times.

    ``phrase`` has words joined by blanks. Rarer phrases may be there too.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    frequent = spark.sparkContext.broadcast(_frequent_pairs(texts, min_count, max_filter_mb))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokens(batches):
            word, distinct = tokens.word, len(tokens.words)
            pairs, hashed = tokens.pairs()
            goes_on = np.zeros(len(word) + max_words, bool)  # whether a word and the next are a frequent pair
            goes_on[pairs[frequent.value.holds(hashed)]] = True
            at, code = np.arange(len(word)), tokens.lang * distinct + word  # where phrases of one size begin, and which they are
            for size in range(1, max_words + 1):
                if size > 1:
                    longer = goes_on[at + size - 2]
                    at = at[longer]
                    code = code[longer] * distinct + word[at + size - 1]
                _, first, code, n = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
                first = at[first]
                phrase = pc.binary_join_element_wise(*(tokens.words.take(pa.array(word[first + k])) for k in range(size)), " ")
                yield pa.RecordBatch.from_arrays([tokens.langs.take(pa.array(tokens.lang[first])), phrase, pa.array(n)], ["lang", "phrase", "count"])

    return texts.mapInArrow(count, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _read_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the beginnings of each phrase, shortest first, and the largest count of a phrase that is one word longer.

    Rows come in order of their words, so all beginnings of a phrase come
    before it, and what it begins follows it at once.
    """
    opened, done = [], []  # phrases that may still be continued, each the beginning of the next; and those that can't

    def close() -> None:
        lang, words, phrase, count, longer = opened.pop()
        if opened:
            done.append((lang, phrase, count, [beginning[3] for beginning in opened], longer))

    def finished() -> pa.RecordBatch:
        columns = [pa.array([row[k] for row in done], kind) for k, kind in
                   enumerate((pa.string(), pa.string(), pa.int64(), pa.list_(pa.int64()), pa.int64()))]
        done.clear()
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "count", "parts", "longer"])

    for batch in batches:
        for lang, words, phrase, count in zip(*(batch.column(c).to_pylist() for c in ("lang", "words", "phrase", "count"))):
            while opened and (lang != opened[-1][0] or words[:-1][:len(opened)] != opened[-1][1]):
                close()
            if opened:
                opened[-1][4] = max(opened[-1][4], count)
            opened.append([lang, words, phrase, count, 0])
        yield finished()
    while opened:
        close()
    yield finished()


def _parts(phrases: DataFrame, totals: DataFrame, reverse: bool) -> DataFrame:
    """``parts`` and ``longer`` of each phrase from its first words on, or from its last ones back.

    Phrases that share that word go to one task. Those of hot words go to
    several, by the next word, with a copy of the hot word's count for each.
    """
    words = F.split("phrase", " ")
    phrases = phrases.withColumn("words", F.reverse(words) if reverse else words)
    single = F.size("words") == 1
    every = totals.agg(F.sum("n")).first()[0] or 0
    hot = phrases.filter(single & (F.col("count") * _HOT_SHARE >= every)).select("lang", F.col("phrase").alias("first"), F.lit(True).alias("hot"))
    spots = F.when(F.col("hot") & single, F.sequence(F.lit(0), F.lit(_SPREAD - 1))).when(
        F.col("hot"), F.array(F.pmod(F.hash(F.get("words", F.lit(1))), F.lit(_SPREAD)))).otherwise(F.array(F.lit(0)))
    dealt = phrases.withColumn("first", F.get("words", F.lit(0))).join(F.broadcast(hot), ["lang", "first"], "left")
    rows = dealt.select("lang", "first", F.explode(spots).alias("spot"), "words", "phrase", "count").repartition("lang", "first", "spot")
    return rows.sortWithinPartitions("lang", "first", "spot", "words").mapInArrow(
        _read_stream, "lang string, phrase string, count long, parts array<long>, longer long")


def _weakest_cut() -> Column:
    """The cut with the lowest score: ``score``, number of words before it, and the counts on both sides."""
    def cut(k: Column) -> Column:
        before, after = F.get("beginnings", k - 1), F.get("ends", F.size("ends") - k)
        twice = F.col("count").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)")
        return F.struct(F.call_function("div", twice, (before + after).cast("decimal(20,0)")).alias("score"), k.alias("k"), before.alias("l"), after.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("ends")), cut))


def find_collocations(spark: SparkSession, docs: DataFrame, max_words: int = 4, min_count: int = 30, absorbed_pct: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words most often come together.

    Per phrase: ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, the counts
    ``l`` and ``r`` of the two parts it is cut into, the language's number of
    words ``n``, and ``score``: 2,000,000 a / (l + r), rounded down, at the cut where
    that is lowest. Phrases of two to ``max_words`` words found ``min_count`` times
    are ranked, unless a longer one of them has ``absorbed_pct`` percent of the count.

    Words are in lower case (A-Z only) and phrases don't cross punctuation or
    line ends. A null language is ``und``; null texts have no words. Repeated
    rows count each. Ties go by count, then by phrase.
    """
    place = shared_dir(spark, "phrases")
    with small_batches(spark), shuffles_dropped(spark):
        count_phrases(spark, docs, max_words, min_count).write.parquet(place)
    counted = spark.read.parquet(place)
    totals = counted.filter("NOT contains(phrase, ' ')").groupBy("lang").agg(F.sum("count").alias("n"))
    phrases = counted.filter(F.col("count") >= min_count)
    forward = _parts(phrases, totals, reverse=False).withColumnsRenamed({"parts": "beginnings", "longer": "longer_after"})
    backward = _parts(phrases, totals, reverse=True).select("lang", "phrase", F.col("parts").alias("ends"), F.col("longer").alias("longer_before"))
    both = forward.join(backward.hint("merge"), ["lang", "phrase"])
    whole = both.filter(100 * F.greatest("longer_after", "longer_before") < absorbed_pct * F.col("count"))
    scored = whole.select("lang", "phrase", F.col("count").alias("a"), _weakest_cut().alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

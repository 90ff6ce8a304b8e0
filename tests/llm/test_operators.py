"""Each operator against a brute-force version, a round trip or held-out accuracy, on small rows that include odd ones."""

import base64
import hashlib
import io
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from supplyline.llm import imatch, katz, language, mixing, packing, quality, simhash, token_counts, toxicity, warc
from supplyline.llm.tokenizer import Encoder, TokenizerFile
from supplyline.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up texts: null, empty, blank, short, odd white space, repeated and long ones.
TEXTS = [None, "", " \n ", "one", "a  b\t c", "Don't stop.\nGo on", "x y z x y z x y z", "x y z x y z x y z", "<|endoftext|> a",
         "日本 語 ñandú é", "word " * 3000 + "end"]


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None if k % 5 == 0 else "en", None if k % 4 == 0 else f"s{k % 3}", 0) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoder_equals_the_library():
    from tokenizers import Tokenizer

    file = TokenizerFile(tokenizer_path())
    texts = [t or "" for t in TEXTS] + ["we'll 12a x_y ... foo,. bar.,", "\na", "a ", "q.\nr,\ns"]
    own = [ids[a:b].tolist() for ids, at in Encoder(file.kind, file.content).encode(pa.array(texts)) for a, b in zip(at, at[1:])]
    library = Tokenizer.from_file(tokenizer_path())
    assert own == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_keeps_every_token_once(spark, docs, nothing):
    rows = packing.pack(spark, docs, tokenizer_path(), window=64, open_windows=2).collect()
    file = TokenizerFile(tokenizer_path())
    ids = [x[a:b] for x, at in Encoder(file.kind, file.content).encode(pa.array(TEXTS)) for a, b in zip(at, at[1:])]
    for k, own in enumerate(ids):
        pieces = sorted((r.start, bytes(r.token_ids)) for r in rows if r.doc_id == k)
        assert b"".join(p for _, p in pieces) == np.append(own, 1).astype("<u4").tobytes()
    for number in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == number), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert packing.pack(spark, nothing, tokenizer_path()).count() == 0


def test_token_counts_are_cached(spark, docs, scratch_dir):
    want = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(spark, docs, tokenizer_path(), scratch_dir + "/c").collect()}
    stored = spark.read.parquet(scratch_dir + "/c").count()
    again = token_counts.count_tokens(spark, docs, tokenizer_path(), scratch_dir + "/c").collect()
    assert {r.doc_id: r.n_tokens for r in again} == want
    assert spark.read.parquet(scratch_dir + "/c").count() == stored == len({t or "" for t in TEXTS})


def plain_fingerprint(text):
    words = [w for w in re.split("[\x20\x09-\x0D]+", (text or "").lower()) if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, docs, nothing):
    rows = simhash.near_duplicates(spark, docs).collect()
    prints = {k: plain_fingerprint(t) for k, t in enumerate(TEXTS)}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash.near_duplicates(spark, nothing).count() == 0


def test_trie_join_finds_all_near_pairs():
    draw = np.random.default_rng(1)
    values = draw.integers(0, 2**64, 200, dtype=np.uint64)
    near = values.copy()
    for _ in range(4):
        near ^= np.uint64(1) << draw.integers(0, 64, 200, dtype=np.uint64)
    values = np.unique(np.concatenate([values, near]))
    want = {(i, j) for i in range(len(values)) for j in range(i) if (int(values[i]) ^ int(values[j])).bit_count() <= 4}
    found = set()
    for at, ends, budgets in simhash._rotations(4):
        turned = (values << np.uint64(at)) | (values >> np.uint64(64 - at)) if at else values
        order = np.argsort(turned)
        for i, j in simhash.trie_pairs(turned[order], ends, budgets, 4):
            found |= {(max(a, b), min(a, b)) for a, b in zip(order[i].tolist(), order[j].tolist())}
    assert found == want


def test_large_group_of_near_fingerprints_is_found_whole(spark):
    draw = np.random.default_rng(3)
    near = np.zeros(3000, np.uint64)  # made-up fingerprints: each differs from zero in up to three bits
    for _ in range(3):
        near ^= np.uint64(1) << draw.integers(0, 64, len(near)).astype(np.uint64)
    values = np.unique(np.concatenate([near, draw.integers(1 << 62, 1 << 63, 500).astype(np.uint64)]))
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values[:i] ^ values[i]) <= 4).tolist():
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    want = [find(i) for i in range(len(values))]
    table = spark.createDataFrame([(k, v) for k, v in enumerate(values.view(np.int64).tolist())], "id long, fingerprint long")
    found = connected_components(simhash.near_links(table)).collect()
    groups = {r.node: r.component for r in found}
    assert [groups.get(k, k) for k in range(len(values))] == want


def test_work_on_a_group_of_near_fingerprints_grows_with_its_size_not_its_pairs(monkeypatch):
    draw = np.random.default_rng(4)
    search, seen = simhash.trie_pairs, []

    def counted(*args):
        for i, j in search(*args):
            seen.append(len(i))
            yield i, j

    monkeypatch.setattr(simhash, "trie_pairs", counted)

    def visited(n):
        values = np.zeros(n, np.uint64)  # made-up fingerprints near zero
        for _ in range(3):
            values ^= np.uint64(1) << draw.integers(0, 50, n).astype(np.uint64)
        values = np.unique(values)
        seen.clear()
        links = sum(len(a) for a, _ in simhash.spanning_links(values, [12, 64], [0, 4], 4))
        assert 0 < links < len(values)
        return sum(seen) / len(values)

    small, large = visited(10_000), visited(40_000)
    assert large < 1.5 * small + 1


def plain_statistics(text):
    words = [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_quality_statistics_and_outliers(spark, docs, nothing):
    rows = quality.judge(spark, docs).collect()
    assert {r.doc_id: tuple(r[1:6]) for r in rows} == {k: plain_statistics(t) for k, t in enumerate(TEXTS)}
    assert not any(r.kept for r in rows)
    assert quality.judge(spark, nothing).count() == 0
    draw = np.random.default_rng(2)  # made-up prose, with one text full of symbols
    texts = [" ".join("abcdefgh"[:n] + str(k) for k, n in enumerate(draw.integers(1, 8, 80))) for _ in range(150)]
    table = spark.createDataFrame([(k, t, "en", "s", 0) for k, t in enumerate([*texts, " ".join(f"w{k}$$$" for k in range(80))])], SCHEMA)
    assert [r.doc_id for r in quality.judge(spark, table).filter("NOT kept").collect()] == [150]


def test_good_documents_need_no_id_of_their_own(spark):
    good = [" ".join(f"w{k}x{n}" for n in range(60)) for k in range(4)]  # made-up prose
    rows = [(None, good[0]), (None, good[1]), (None, "short"), (None, None), (7, good[2]), (7, "short too"), (8, good[3])]
    table = spark.createDataFrame([(k, t, "en", None, 0) for k, t in rows], SCHEMA)
    kept = quality.keep_good(spark, table).collect()
    assert sorted(r.text for r in kept) == good and sorted(str(r.doc_id) for r in kept) == ["7", "8", "None", "None"]


def test_mix_reaches_targets(spark, nothing):
    rows = [(k, "w " * (k % 17), None, [None, "a", "b", "c"][k % 4 if k < 60 else 1], 0) for k in range(400)]
    mixed = mixing.mix(spark, spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert (mixed.taken <= 3 * mixed["size"]).all()
    by_source = mixed.groupby(mixed.source.fillna("~")).agg({"taken": "sum", "target": "first", "size": "sum"})
    assert ((by_source.taken - by_source.target).abs() <= 1).all()
    assert math.isclose(by_source.target.sum(), mixed["size"].sum())
    assert np.isclose(by_source.target["b"], 3 * by_source["size"]["b"])
    assert mixing.mix(spark, nothing).count() == 0


def test_language_profiles(spark, docs, nothing):
    known = [("the cat and the dog are in the house", "en"), ("der Hund und die Katze sind in dem Haus", "de")]
    profiles = language.learn_profiles(spark.createDataFrame(known, "text string, lang string"))
    table = spark.createDataFrame([("the dog and the house",), ("die Katze und das Haus",), (None,), ("12 !",)], "text string")
    assert [r.lang_pred for r in language.identify(spark, table, profiles).collect()] == ["en", "de", "und", "und"]
    assert language.identify(spark, docs, profiles).count() == len(TEXTS)
    assert {r.lang_pred for r in language.identify(spark, docs, language.learn_profiles(nothing)).collect()} == {"und"}


def test_toxicity_generalises_to_misspellings():
    draw = np.random.default_rng(3)
    words = ["house", "garden", "river", "window", "yellow", "planet", "silver", "morning"]
    # Made-up labelled texts: the second half contains an insult.
    texts = [" ".join(draw.choice(words, 12)) + (" stupidest" if k >= 100 else "") for k in range(200)]
    model = toxicity.train(toxicity.word_counts(pa.array(texts)), np.arange(200) >= 100)
    clean, toxic, empty = model.score(pa.array(["river garden yellow house", "river garden stupidestt house", None]))
    assert clean < 0.3 < 0.7 < toxic and 0 <= empty <= 1
    assert 0 < toxicity.train(toxicity.word_counts(pa.array([], pa.string())), np.array([])).score(pa.array(["a"]))[0] < 1


def test_imatch_likeness(spark, docs):
    lexicon = imatch.learn_lexicon(docs)
    a = " ".join(f"term{k}" for k in range(400))
    b = " ".join(f"term{k}" for k in range(200, 600))
    prints = imatch.fingerprints(pa.array([a, a, b, "other words", ""]), lexicon)
    same, half, none = imatch.likeness(prints[[0, 0, 0]], prints[[1, 2, 3]])
    assert same == 1 and 0.05 < half < 0.8 and none == 0
    shuffled = " ".join(sorted(a.split(), reverse=True)) + " term7"
    assert (imatch.fingerprints(pa.array([shuffled]), lexicon) == prints[0]).all()
    marked = imatch.compare(spark, docs.withColumn("fingerprint", F.lit(1)), lexicon)
    assert marked.columns == ["doc_id", "lang", "source", "n_chars", "fingerprint"]


def test_archives_round_trip(spark, scratch_dir):
    pages = [(k, f"http://x/{k}", h) for k, h in enumerate([None, "", "<p>é</p>", "<p>é</p>", "x" * 300_000, *map(str, range(200))])]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    rows = {r.page_id: r for r in warc.archived_pages(spark, table).collect()}
    assert len(rows) == len(pages)
    assert {k: r.refers_to for k, r in rows.items() if r.record_type == "revisit"} == {1: 0, 3: 2}
    assert all(rows[k].payload_digest == base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for k, _, h in pages)
    without_id = spark.createDataFrame([(None, None, "<p>"), (5, "u", "<p>")], "page_id long, url string, html string")
    assert {(r.page_id, r.refers_to) for r in warc.archived_pages(spark, without_id).collect()} == {(None, 5), (5, None)}
    assert warc.archived_pages(spark, table.limit(0)).count() == 0


def test_damaged_archives_are_refused():
    import zstandard

    whole = zstandard.compress(warc.record("response", "a", "u", b"payload"))
    assert next(warc.read_records(io.BytesIO(whole)))[-1] == b"payload"
    for bad in (whole[:-3], zstandard.compress(b"no header"), zstandard.compress(warc.record("response", "a", "u", b"payload")[:-5])):
        with pytest.raises(warc.ArchiveError):
            list(warc.read_records(io.BytesIO(bad)))


def test_language_model_sums_to_one(spark, docs, nothing):
    texts = ["a b a b c", "a b d", "c a b a", None, "e"]
    model = katz.train(spark, spark.createDataFrame([(t,) for t in texts], "text string"))
    counts = Counter(w for t in texts for w in [*(t or "").split(), None])
    assert (model.total, model.kinds) == (sum(counts.values()), len(counts))
    words = np.concatenate([np.frombuffer(r["counts"], "<i8") for r in model.words.collect()])
    assert math.isclose(model.word_probability(words).sum() + model.unseen, 1)
    # After each word, all words, the end mark and the unseen ones have probabilities that sum to one.
    # Text "x y" is P(x) P(y after x) P(end after y), so longer texts are compared with their beginnings.
    known = [w for w in counts if w]
    asked = ["", *known, "zzz", *(f"{x} {y}" for x in known for y in [*known, "zzz"])]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(asked)], "doc_id long, text string")
    found = {asked[r.doc_id]: 10**r.score for r in katz.score(spark, table, model).collect()}
    ends = plain_ends(texts, model)
    start = {x: found[x] / ends[x] for x in [*known, "zzz"]}
    assert math.isclose(found[""] + sum(start.values()), 1, rel_tol=1e-5)
    for x in known:
        assert math.isclose(ends[x] + sum(found[f"{x} {y}"] / start[x] / ends[y] for y in [*known, "zzz"]), 1, rel_tol=1e-5)
    found = katz.score(spark, docs, model).toPandas()
    assert len(found) == len(TEXTS) and np.isfinite(found.score).all()
    assert katz.score(spark, docs, katz.train(spark, nothing)).count() == len(TEXTS)


def plain_model(texts, model):
    """Probability of a token after another, by the definition and with the model's discounts."""
    tokens = [[None, *(t or "").split(), None] for t in texts]
    words, pairs = Counter(w for t in tokens for w in t[1:]), Counter(p for t in tokens for p in zip(t, t[1:]))
    after = {}
    for (x, y), n in pairs.items():
        after.setdefault(x, {})[y] = n * model.pair_discount[min(n, katz.DISCOUNTED + 1)]

    def own(y):
        return model.word_probability(np.array([words[y]]))[0]

    def probability(x, y):
        if x not in after:
            return own(y)
        seen, n = after[x], words[x]
        n += n - sum(seen.values()) <= 1e-9 * n
        return seen[y] / n if y in seen else own(y) * (1 - sum(seen.values()) / n) / (1 - sum(map(own, seen)))

    return probability


def plain_ends(texts, model):
    probability = plain_model(texts, model)
    return {w: probability(w, None) for w in [*{w for t in texts for w in (t or "").split()}, "zzz"]}


def test_language_model_counts_pairs_of_rare_words(spark):
    # Made-up text of over 60,000 tokens, in which "rare" and "pair" are used twice each.
    texts = [" ".join(f"w{(k * n) % 97}" for n in range(1000)) for k in range(130)] + ["rare pair w1", "w2 rare pair"]
    model = katz.train(spark, spark.createDataFrame([(t,) for t in texts], "text string"))
    asked = ["rare pair", "pair rare", "w1 rare pair w5", "new rare", texts[5], ""]
    found = katz.score(spark, spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()
    probability = plain_model(texts, model)
    for row in found:
        tokens = [None, *asked[row.doc_id].split(), None]
        assert math.isclose(row.score, sum(math.log10(probability(x, y)) for x, y in zip(tokens, tokens[1:])), rel_tol=1e-5)


def test_plain_counts_of_the_language_model(spark, docs, monkeypatch):
    texts = [*TEXTS, "One two TWO", "a a\tb", None]
    seen = Counter(w for t in texts for w in [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None])
    model = katz.train(spark, spark.createDataFrame([(t,) for t in texts], "text string"))
    asked = [*TEXTS, "two new words", "TWO\ntwo"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(asked)] + [(None, "one")], "doc_id long, text string")
    monkeypatch.setattr(katz, "_BUCKET_BYTES", 1000)  # so that texts are scored in several rounds
    found = {row.doc_id: row for row in katz.score(spark, rows, model).collect()}
    assert len(found) == len(asked) + 1 and found[None].n_tokens == 2
    for k, text in enumerate(asked):
        tokens = [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]
        base = sum(math.log10((seen[w] + 0.5) / (seen.total() + 0.5 * (len(seen) + 1))) for w in tokens)
        assert (found[k].n_tokens, found[k].n_known) == (len(tokens), sum(w in seen for w in tokens))
        assert math.isclose(found[k].base_score, base, rel_tol=1e-9)


def test_copies_of_a_text_hide_no_language(spark):
    german, english = "Der schnelle Fuchs springt über den faulen Hund", "The quick fox number {} jumps over the lazy dog and then sleeps"
    copies = spark.range(30_000).select(F.lit(german).alias("text"), F.lit("de").alias("lang"))
    others = spark.createDataFrame([(english.format("x" * k), "en") for k in range(50)], "text string, lang string")
    profiles = language.learn_profiles(copies.union(others), sample_docs=100)
    asked = spark.createDataFrame([(1, "Ein Hund und der Fuchs"), (2, "the dog and the fox")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(spark, asked, profiles).collect()} == {1: "de", 2: "en"}


def test_long_texts_have_no_false_repeats(spark):
    # In these three million numbers, two windows of three share the upper bits of their hashes.
    numbers = F.array_join(F.sequence(F.lit(10_000_000), F.col("id") + 13_000_000), " ")
    row = quality.with_statistics(spark.range(1).select(F.lit(1).alias("doc_id"), numbers.alias("text"))).first()
    assert (row.n_words, row.n_repeat_words) == (3_000_001, 0)


def test_robust_estimate_has_the_smallest_determinant(spark):
    draw = np.random.default_rng(2)
    values = np.vstack([draw.normal(0, 1, (150, 4)), draw.normal(9, 0.3, (50, 4))])  # a quarter are outliers
    rows = spark.createDataFrame([("all", k % quality.SLICES, *map(float, v)) for k, v in enumerate(values)], ["pool", "slice", *quality.FEATURES])
    found = quality._minimum_covariance(rows, 0.75, 30).first()
    assert np.allclose([found[f"m{i}"] for i in range(4)], values[:150].mean(axis=0), atol=0.02)


def test_toxic_documents_go_whatever_their_id(spark):
    # Made-up texts; every third has an insult.
    texts = [f"garden river {k % 7} yellow house" + " stupidest" * (k % 3 == 0) for k in range(120)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(120)], "doc_id long, toxic long")
    model = toxicity.learn(labels, docs)
    asked = docs.limit(0).union(spark.createDataFrame([(None, "the stupidest garden", "a"), (None, "yellow river", "b"), (None, None, "c")], docs.schema))
    assert {r.score for r in toxicity.keep_clean(spark, asked, model).collect()} == {"b", "c"}


def test_columns_of_any_name_come_through_the_mix(spark):
    names = ["doc_id", "source", "text", "size", "source_size", "target", "taken", "draw", "whole", "_own", "own", "last_draw"]
    rows = spark.createDataFrame([(k, "s", "one two", *"abcdefghi") for k in range(9)], names)
    mixed = mixing.mixed_documents(spark, rows, weights=(1,))
    assert mixed.columns == names and {tuple(r)[3:] for r in mixed.collect()} == {tuple("abcdefghi")}
    table = mixing.mix(spark, rows.drop("size", "source_size", "target", "taken"))
    assert {(r.draw, r.whole, r.last_draw, r["size"]) for r in table.collect()} == {("e", "f", "i", 2)}


def test_counted_tokens_equal_the_library(spark, docs, scratch_dir):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path())
    found = token_counts.count_tokens(spark, docs, tokenizer_path(), f"{scratch_dir}/cache").collect()
    assert {r.doc_id: r.n_tokens for r in found} == {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(TEXTS)}


def test_fold_matches_crc32(spark):
    row = spark.range(5).select(F.crc32(F.col("id").cast("string").cast("binary")).alias("c")).collect()
    assert [r.c for r in row] == [zlib.crc32(str(k).encode()) for k in range(5)]

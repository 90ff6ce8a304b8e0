"""Quality rules: fixed limits on word statistics, then robust multivariate outliers per language and source.

Everything here is built from DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.session import ensure_lineage_checkpoints

SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of three words that occurs more than once."""

    def covered(hashes: Column) -> Column:
        n = F.greatest(F.size(hashes) - 2, F.lit(0))
        # A window's hash with its position in the low bits: sorting brings equal windows together.
        low = F.pow(F.lit(2), F.ceil(F.log2(n + 2))).cast("long") - 1
        windows = F.transform(
            F.slice(hashes, F.lit(1), n),
            lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i),
        )

        def positions(ordered: Column) -> Column:
            def same(x: Column, k: Column) -> Column:
                other = F.get(ordered, k)
                return F.coalesce(x.bitwiseXOR(other).bitwiseAND(F.bitwise_not(low)) == 0, F.lit(False))

            repeated = F.filter(ordered, lambda x, k: same(x, k + 1) | same(x, k - 1))
            return F.transform(repeated, lambda x: x.bitwiseAND(low))

        def confirmed(at: Column) -> Column:
            """Those of the positions found whose windows have equal hashes of full length too."""
            whole = F.transform(at, lambda i: F.struct(F.xxhash64(F.lit(1), F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("i")))
            same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
            return _let(F.sort_array(whole), lambda w: F.transform(
                F.filter(w, lambda x, k: same(x, F.get(w, k + 1)) | same(x, F.get(w, k - 1))), lambda x: x["i"]))

        at = _let(_let(F.sort_array(windows), positions), confirmed)
        return F.size(F.array_distinct(F.flatten(F.transform(at, lambda i: F.array(i, i + 1, i + 2)))))

    return _let(F.transform(tokens, lambda w: F.xxhash64(w)), covered)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (all long) of ``text``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    statistics = _let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return docs.drop(*names).withColumn("_s", statistics).select("*", *(F.col(f"_s.{n}") for n in names)).drop("_s")


# What the outlier test compares, and the least spread that counts as one of each. Without it, a
# group in which nearly every document has no symbol at all would reject the first one that has.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "symbols": ("ln(1 + n_symbols / n_words)", 0.05),
    "dup_lines": ("n_dup_lines / n_words", 0.01),
    "repeats": ("n_repeat_words / n_words", 0.1),
}


def _chi2_cdf(x: float, dof: int) -> float:
    """Distribution function of chi-square with an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dof // 2))


def chi2_quantile(p: float, dof: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_cdf(middle, dof) < p else (low, middle)
    return high


def _cholesky(estimates: DataFrame, scale: float) -> DataFrame:
    """From means ``m<i>`` and covariances ``c<i>_<j>``: the lower triangle ``l<i>_<j>`` that whitens a vector.

    ``determinant`` is half the logarithm of the covariances' determinant.
    """
    out = estimates
    for j, (_, least) in enumerate(FEATURES.values()):
        for i in range(j, len(FEATURES)):
            rest = F.col(f"c{i}_{j}") * scale
            for k in range(j):
                rest = rest - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}")
            out = out.withColumn(f"l{i}_{j}", F.sqrt(rest + least**2) if i == j else rest / F.col(f"l{j}_{j}"))
    size = sum((F.ln(f"l{i}_{i}") for i in range(1, len(FEATURES))), F.ln("l0_0"))
    return out.select("pool", "start", size.alias("determinant"), *(c for c in out.columns if c[0] in "ml"))


def _squared_distance() -> Column:
    """Mahalanobis distance, squared, of the features from their pool's estimate."""
    white: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m{i}")
        for k, y in enumerate(white):
            rest = rest - F.col(f"l{i}_{k}") * y
        white.append(rest / F.col(f"l{i}_{i}"))
    return sum((y * y for y in white[1:]), white[0] * white[0])


SLICES = 16  # over so many tasks a join spreads the rows of one group


def _join_spread(rows: DataFrame, facts: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join the few rows of ``facts`` per key to ``rows``, whose ``slice`` keeps a large group from meeting in one task."""
    copies = facts.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    return rows.join(copies, [*keys, "slice"], how)


def _pools(rows: DataFrame, min_rows: int) -> DataFrame:
    """Per language and source (``own``): the ``pool`` it is judged in.

    Groups under ``min_rows`` join the other small ones of their language, and
    those that are still small join one common pool.
    """
    own = rows.groupBy("own", "lang").agg(F.count("*").alias("n"))
    small = own.filter(F.col("n") < min_rows).groupBy(F.col("lang").alias("_lang")).agg(F.sum("n").alias("together"))
    language = F.to_json(F.struct(F.lit("language").alias("pool"), "lang"))
    pool = F.when(F.col("n") >= min_rows, F.col("own")).when(F.col("together") >= min_rows, language).otherwise("all")
    return own.join(small, F.col("lang").eqNullSafe(F.col("_lang")), "left").select("own", pool.alias("pool"))


def _minimum_covariance(rows: DataFrame, coverage: float, max_steps: int) -> DataFrame:
    """Per ``pool``: mean and whitening triangle of the ``coverage`` share of rows with the smallest covariance determinant.

    Takes the rows closest to an estimate and estimates from them anew, until no
    determinant falls any more. That is done from two starts, medians with
    quartile spreads and plain means with covariances; the smaller determinant
    counts. All steps are aggregates, so no group meets in one task.
    """
    names, n = list(FEATURES), len(FEATURES)
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    moments = [*(F.avg(c).alias(f"m{i}") for i, c in enumerate(names)), *(F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in pairs)]
    middle = [F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, c in enumerate(names)]
    spread = lambda i: F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2)
    medians = rows.groupBy("pool").agg(*middle).select(
        "pool", F.lit(0).alias("start"), *(F.col(f"q{i}")[1].alias(f"m{i}") for i in range(n)),
        *((spread(i) if i == j else F.lit(0.0)).alias(f"c{i}_{j}") for i, j in pairs))
    means = rows.groupBy("pool").agg(F.lit(1).alias("start"), *moments)
    estimate = _cholesky(medians.unionByName(means), 1.0).checkpoint()
    scale = coverage / _chi2_cdf(chi2_quantile(coverage, n), n + 2)  # what is cut off would widen a normal sample so much
    for step in range(max_steps):
        near = _join_spread(rows, estimate, "pool").select("pool", "start", "slice", *names, _squared_distance().alias("d"))
        limit = near.groupBy("pool", "start").agg(F.percentile_approx("d", coverage, 1000).alias("limit"))
        subset = _join_spread(near, limit, "pool", "start").filter("d <= limit").groupBy("pool", "start").agg(*moments)
        before, estimate = estimate.select("pool", "start", F.col("determinant").alias("before")), _cholesky(subset, scale).checkpoint()
        # The starts aren't estimates from a share of the rows, so the first determinants can't be compared with theirs.
        if step and not estimate.join(before, ["pool", "start"]).filter("determinant < before - 0.001").head(1):
            break
    best = F.min_by(F.struct(*estimate.columns[3:]), F.struct("determinant", "start"))
    return estimate.groupBy("pool").agg(best.alias("best")).select("pool", "best.*")


def judge(spark: SparkSession, docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, min_rows: int = 20,
          coverage: float = 0.75, max_steps: int = 30, outliers: float = 1e-4) -> DataFrame:
    """Per document: ``doc_id``, its word statistics, ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rule with fewer than ``min_words`` words or more
    than ``max_repeat_percent`` percent of its words in repeated three-word
    windows. The others are outliers if their squared Mahalanobis distance from
    the robust estimate of their language and source is larger than a normal
    sample would exceed with probability ``outliers``. Needs ``doc_id``,
    ``text``, ``lang`` and ``source``; other columns are ignored. A null text
    has no words and fails. Null languages and sources are groups like others.
    Repeated rows are judged and returned each. With fewer than two documents
    to learn from, only the base rule decides.
    """
    ensure_lineage_checkpoints(spark)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    own = F.to_json(F.struct("lang", "source"))
    judged = with_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text")
    # Stored before any join uses it, so that a recomputed task can't deal rows differently.
    slice_no = F.pmod(F.monotonically_increasing_id(), F.lit(SLICES)).cast("int")
    judged = judged.withColumns({"base_failed": failed, "own": own, "slice": slice_no}).checkpoint()
    learnt = judged.filter("NOT base_failed")
    pools = _pools(learnt, min_rows).checkpoint()
    features = {name: F.expr(value) for name, (value, _) in FEATURES.items()}
    rows = _join_spread(learnt, pools, "own").select("pool", "slice", *(v.alias(k) for k, v in features.items()))
    estimate = _minimum_covariance(rows, coverage, max_steps)
    limits = pools.join(estimate, "pool").drop("pool")
    distance = F.when(~F.col("base_failed"), _squared_distance())
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= chi2_quantile(1 - outliers, len(FEATURES)))
    return (
        _join_spread(judged, limits, "own", how="left")
        .withColumns({k: F.when(~F.col("base_failed"), v) for k, v in features.items()})
        .withColumn("distance", distance).withColumn("kept", kept)
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept")
    )


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that pass ``judge``, whole and with their columns.

    Documents are told apart by all that their verdict depends on, so those
    without an id, or with an id that others have too, get their own verdict.
    """
    content = [F.col("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")), F.to_json(F.struct("lang", "source"))]
    key = F.struct(F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b"))
    good = judge(spark, docs.withColumn("doc_id", key)).filter("kept").select(F.col("doc_id").alias("_key")).distinct()
    return docs.join(good, key == F.col("_key"), "left_semi").select(docs.columns)

"""Quality rules: text measures, and how much a text reads like trusted text.

Every word and every pair of neighbouring words is hashed into a bucket. Two multinomials
over the buckets are estimated for every language, one from trusted texts and one from the
whole corpus, and a text's score is its mean log-likelihood ratio per n-gram. What is common in
the corpus but not in trusted documents scores low. Everything runs as built-in column functions on the row itself,
so no text is shuffled.
"""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from tripkit.llm.shared import WORD_PATTERN, numbered, smallest_by_hash, stored

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW = 5


def _bucket(ngram, buckets):
    """Bucket of an n-gram's hash."""
    return F.pmod(ngram, F.lit(buckets)).cast("int")


def _hashed(words):
    return F.transform(words, lambda word: F.xxhash64(word))


def _ngrams(hashes):
    """Hashes of all words of a text, whole, and of all pairs of neighbours."""
    pairs = F.greatest(F.size(hashes) - 1, F.lit(0))
    return F.concat(hashes, F.zip_with(
        F.slice(hashes, F.lit(1), pairs), F.slice(hashes, F.lit(2), pairs), lambda a, b: F.xxhash64(a, b)))


def _words(text):
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD_PATTERN), F.lit(0))


def fit_ratios(docs, trusted, key="doc_id", text="text", language="lang", buckets=16384, most_trusted=100_000):
    """The log-likelihood ratios of the n-gram buckets, as a list for every language.

    The corpus side counts all texts of ``docs`` in a language; the trusted side those whose
    key is in ``trusted``, at most ``most_trusted`` of them, chosen by hash. That bounds what
    is broadcast, so texts are counted where they are read. The trusted counts are smoothed by the corpus, so that few trusted texts say little.
    Languages without trusted texts are left out; texts of no known language count as one,
    named "". Only the sums of the buckets reach the driver.
    """
    chosen = smallest_by_hash(trusted, key, most_trusted).withColumn("_trusted", F.lit(1))
    rows = docs.select(key, _language(language).alias("language"), text).join(F.broadcast(chosen), key, "left")
    hashed = rows.select("language", "_trusted", _hashed(_words(text)).alias("_hashes"))
    ngrams = hashed.select("language", "_trusted", F.explode(_ngrams(F.col("_hashes"))).alias("ngram"))
    counts = (
        ngrams.select("language", "_trusted", _bucket(F.col("ngram"), buckets).alias("bucket"))
        .groupBy("language", "bucket").agg(F.count(F.lit(1)).alias("corpus"), F.count("_trusted").alias("trusted"))
        .collect()
    )
    sums = defaultdict(lambda: ([1] * buckets, [0] * buckets))
    for language, bucket, in_corpus, in_trusted in counts:
        corpus, target = sums[language]
        corpus[bucket] += in_corpus
        target[bucket] += in_trusted
    return {name: _ratios(*sums[name]) for name in sorted(sums) if any(sums[name][1])}


def _ratios(corpus, target):
    """Log ratios of two lists of counts; the second is smoothed by one count a bucket, dealt like the first."""
    total, size = sum(corpus), len(corpus)
    shift = math.log(total) - math.log(sum(target) + size)
    return [round(math.log(t + size * c / total) - math.log(c) + shift, 4) for t, c in zip(target, corpus)]


def _language(language):
    return F.coalesce(F.col(language), F.lit(""))


def measure(docs, ratios, text="text", language="lang", floor=-0.12):
    """Add a struct ``_rules`` with the measures of every whole text and the verdict.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    - ``n_dup_lines``: lines with a word that equal an earlier line
    - ``n_repeat_words``: words inside a five-word window found at least twice in the text
    - ``ratio``: mean log-likelihood ratio per n-gram; 0 without words, and in languages
      that ``ratios`` lacks: there the other rules decide alone
    - ``base_failed``: fewer than 10 words, or over a fifth of them repeated
    - ``kept``: not failed, and the ratio is at least ``floor``

    ``ratios`` has a list for every language, or is one list for all. A null text has no
    words. Other columns stay untouched, but for one named ``_rules``, which is replaced.
    """
    names = docs.columns
    docs, numbers = numbered(docs)
    text, language = numbers[text], numbers[language]
    value = F.coalesce(F.col(text), F.lit(""))
    last = F.size("_hashes") - 1
    windows = F.when(
        last >= WINDOW - 1,
        F.transform(
            F.sequence(F.lit(0), last - WINDOW + 1),
            lambda i: F.xxhash64(*(F.get("_hashes", i + k) for k in range(WINDOW))),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    # Most texts repeat no window; only the others are sorted to find where.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    by_hash = F.when(repeats, F.sort_array(placed)).otherwise(
        F.array().cast("array<struct<hash:bigint,at:int>>"))

    def has_twin(item, i):
        same = [F.coalesce(F.get("_sorted", i + k)["hash"] == item["hash"], F.lit(False)) for k in (-1, 1)]
        return same[0] | same[1]

    starts = F.sort_array(F.transform(F.filter("_sorted", has_twin), lambda item: item["at"]))
    # Each window adds the words up to the start of the next one, five at most.
    covered = F.aggregate(
        F.transform("_starts", lambda at, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - at, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n,
    )
    # All lists in one table, after one of zeros for other languages; a row's list begins at _first.
    lists = ratios if isinstance(ratios, dict) else {}
    buckets = len(next(iter(lists.values()), [0.0]) if isinstance(ratios, dict) else ratios)
    first = F.lit(0 if isinstance(ratios, dict) else buckets)
    for i, name in enumerate(lists, 1):
        first = F.when(_language(language) == name, i * buckets).otherwise(first)
    values = [0.0] * buckets + [r for one in (lists.values() if isinstance(ratios, dict) else [ratios]) for r in one]
    table = F.split(F.lit(",".join(map(str, values))), ",").cast("array<double>")
    total = F.aggregate(
        _ngrams(F.col("_hashes")), F.lit(0.0),
        lambda acc, ngram: acc + F.get(table, F.col("_first") + _bucket(ngram, buckets)))
    with_word = F.filter(F.split(value, "\n"), lambda line: line.rlike(WORD_PATTERN))
    own = [F.col(f"`{c}`") for c in docs.columns]
    counts = ["_n_words", "_word_chars", "_lines"]
    scored = [*counts, "_total"]
    # One step per column that a later one uses more than once; the words go early.
    return (
        docs.select(*own, _words(text).alias("_words"), with_word.alias("_lines"), first.alias("_first"))
        .select(
            *own, "_lines", "_first",
            F.size("_words").alias("_n_words"),
            F.length(F.array_join("_words", "")).alias("_word_chars"),
            _hashed("_words").alias("_hashes"),
        )
        .select(*own, *counts, total.alias("_total"), windows.alias("_windows"))
        .select(*own, *scored, by_hash.alias("_sorted"))
        .select(*own, *scored, starts.alias("_starts"))
        .select(*own, *scored, covered.alias("_repeated"))
        .select(*(F.col(numbers[c]).alias(c) for c in names if c != "_rules"), _verdict(value, floor).alias("_rules"))
    )


def _verdict(value, floor):
    n_words, repeated = F.col("_n_words").cast("long"), F.col("_repeated").cast("long")
    ratio = F.when(n_words > 0, F.col("_total") / (2 * n_words - 1)).otherwise(0.0)
    failed = (n_words < 10) | (100 * repeated > 20 * n_words)
    return F.struct(
        n_words.cast("long").alias("n_words"),
        F.col("_word_chars").cast("long").alias("word_chars"),
        F.regexp_count(value, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
        ratio.alias("ratio"),
        failed.alias("base_failed"),
        (~failed & (ratio >= floor)).alias("kept"),
    )


def keep_good(docs, ratios, text="text", language="lang", **options):
    """The rows of ``docs`` that pass, with their columns unchanged."""
    names = docs.columns
    docs, numbers = numbered(docs)
    measured = measure(docs, ratios, numbers[text], numbers[language], **options)
    # Written first: a filter on the verdict would be pushed down and repeat all measures.
    return stored(measured, "rules").where("_rules.kept").drop("_rules").toDF(*names)

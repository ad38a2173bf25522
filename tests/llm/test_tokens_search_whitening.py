"""Token counts, lexical search and whitening against plain versions, and on odd rows."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tripkit.llm import queries, search, tokens, whitening


@pytest.fixture(scope="module")
def counter():
    return tokens.PrefixCounter(os.path.join(os.environ["TOKENIZER_DIR"], queries.WORDS_FILE))


def encoded(counter, text):
    return len(counter.tokenizer.encode(text, add_special_tokens=False).ids)


# ---------------------------------------------------------------- token counts

#: Pieces that meet in unusual ways: contractions, special tokens, accents apart, wide blanks.
PIECES = ["a", "th", "ing", "'", "'ll", "'LL", "é", "e\u0301", "İ", "Σ", "日本", "22", "!", "<|endoftext|>", "<|", " ", "\n ",
          "\x1c", "\x85", "\u2003", "😀", "²", "aaaa", "-", "\u0301"]


def test_every_prefix_has_the_count_of_the_tokenizer(counter):
    draw = random.Random(1)
    for _ in range(300):
        text = "".join(draw.choices(PIECES, k=draw.randint(0, 12)))
        prefixes = counter.prefixes(text)
        assert [prefixes.at(n) for n in range(len(text) + 1)] == [encoded(counter, text[:n]) for n in range(len(text) + 1)]


def test_inner_counts_of_words(counter):
    for word in ("unbelievably", "it'll", "naïve", "x=10;", "日本語", "Don't"):
        assert counter.inside_word(word) == [encoded(counter, word[:n]) for n in range(1, len(word) + 1)]
    assert counter.inside_word("<|endoftext|>") is None and counter.inside_word("e\u0301") is None


def test_longest_prefix_within_a_budget(counter):
    text = "Some words, unbelievably long ones too; it'll do.  "
    for budget in range(encoded(counter, text) + 2):
        longest = max(n for n in range(len(text) + 1) if encoded(counter, text[:n]) <= budget)
        found = counter.prefixes(text).longest(budget)
        # Blanks after the last fitting word add no tokens and are left out.
        assert found <= longest and not text[found:longest].strip()


def test_token_counts_of_documents(spark, sf_small, counter):
    texts = dict(spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect())
    found = queries.document_tokens(spark, sf_small).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), encoded(counter, text))
        assert r.over_limit == (r.n_tokens > 2048) == (r.fitting_chars < len(text))


def test_token_counts_of_odd_rows(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], queries.WORDS_FILE)
    rows = [(1, None, 0), (1, "", 0), (None, "two words", 0), (2, "ab" * 50_000, 0), (2, "two words", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = sorted((r.n_tokens, r.over_limit, r.n_bytes) for r in tokens.count_tokens(docs, file).collect())
    assert found[:4] == [(0, False, 0)] * 2 + [(2, False, 9)] * 2 and found[4][1:] == (True, 100_000)
    assert tokens.count_tokens(docs.limit(0), file).count() == 0


# ---------------------------------------------------------------- lexical search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_search(docs, items, most=20):
    counted = {k: Counter(TERM.findall((t or "").translate(LOWER))) for k, t in docs}
    counted = {k: c for k, c in counted.items() if c}
    n, total = len(counted), sum(c.total() for c in counted.values())
    holding = Counter(term for c in counted.values() for term in c)
    found = []
    for item, text in items:
        scores = Counter()
        for term in TERM.findall((text or "").translate(LOWER)):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
            for key, c in counted.items():
                length = 75 + 25 * c.total() * n // total
                scores[key] += weight * (10**9 * c[term] // (1000 * c[term] + 12 * length))
        best = sorted(((-s, k) for k, s in scores.items() if s > 0))[:most]
        found += [(item, rank, k, -s) for rank, (s, k) in enumerate(best, 1)]
    return sorted(found)


def test_search_against_plain_version(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = plain_search(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert sorted(map(tuple, queries.benchmark_matches(spark, folder).collect())) == expected


def test_search_of_odd_rows(spark):
    docs = [(k, "same Words here") for k in range(9, 0, -1)] + [(20, None), (21, ""), (22, "-- ,"), (23, "Ünder words"), (24, "x " * 50_000)]
    items = [(1, "WORDS under ünder"), (2, None), (3, "..."), (4, "absent"), (5, "x x x"), (6, "same")]
    docs_table = spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, rank int")
    items_table = spark.createDataFrame([(*r, 0) for r in items + items[:1]], "item_id int, text string, score int")
    for block in (1, 512):
        found = search.search(docs_table, items_table, most=5, block_items=block)
        assert sorted(map(tuple, found.collect())) == plain_search(docs, items, most=5)
    assert search.search(docs_table.limit(0), items_table).count() == search.search(docs_table, items_table.limit(0)).count() == 0


def test_weights_beyond_a_tile_stay_exact():
    items = [{0: 3_000_000, 1: 1}, {5000: 2**30}]
    tiles = search.weight_tiles(items, [1001] * 6000)
    sums = np.zeros((6000, 2), object)
    for first, weights, factor in tiles:
        assert weights.max() < 2**20 and len(weights) <= 2**12
        sums[first : first + len(weights)] += weights.astype(np.int64).astype(object) * factor
    assert (sums[0, 0], sums[1, 0], sums[5000, 1], sums.sum()) == (
        3_003_000_000, 1001, 1001 * 2**30, 3_003_001_001 + 1001 * 2**30)


# ---------------------------------------------------------------- whitening

def whitened(rows, **options):
    found = {}
    for r in whitening.whiten(rows, **options).collect():
        found.setdefault(r.vec_id, []).append(r)
    return {k: sorted(v, key=lambda r: r.component) for k, v in found.items()}


def test_whitening_against_plain_version(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(60, 5)) * [3, 1, 1, 0.5, 2] + 100
    vectors = np.concatenate([vectors, vectors[:1].repeat(30, 0)])  # a third of all rows are copies
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0]), (902, [math.nan] * 5), (903, [math.inf] * 5), (904, [1.0])]
    rows = spark.createDataFrame(
        [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(*r, 0) for r in odd], "vec_id long, embedding array<double>, n int")
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ directions[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    found = whitened(rows, components=3)
    assert sorted(found) == list(range(90))
    values = np.array([[r.whitened for r in found[i]] for i in range(90)])
    assert np.allclose(np.abs(values), np.abs(expected), atol=1e-9)
    assert np.allclose(values.T @ values / n, np.eye(3), atol=1e-9)
    assert [found[i][0].deviation for i in range(90)] == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose([r.explained for r in found[0]], variances[::-1][:3] / variances.sum())
    assert found[0][0].n == 90 and found[0][0].identity_error < 1e-9
    assert whitened(rows, weight_by="one")[0][0].n == 60


def test_whitening_without_variance(spark):
    layout = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, []), (2, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitened(spark.createDataFrame(rows, layout)) == {}
    flat = whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (2, [3.0, 2.0])], layout))
    assert [len(flat[1]), len(flat[2])] == [1, 2]  # one component has no variance; a repeated row counts again

"""Tables with extra columns named like an operator's own, with repeated rows, and without rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripkit.llm import credentials, language, lines, minhash, mixing, packing, quality, rules, search, tokens

LAYOUT = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA = [
    "doc", "node", "print", "bands", "found", "bucket", "group", "line", "lines", "drops", "kept", "both", "row", "copy",
    "_words", "_rules", "_both", "_copy", "column0", "kept_text", "n_lines", "n_words", "n_shingles", "size", "order",
    "source_size", "target", "whole", "cut", "taken", "score", "component_id", "tokens", "language", "cell",
]
SHARED = "a line that several of the documents share"


@pytest.fixture(scope="module")
def plain(spark):
    texts = [f"{SHARED}\nnumber {n} " + " ".join(f"word{n * k % 97} and" for k in range(1, 40)) for n in range(1, 7)]
    rows = [(n, text, "en", "ab"[n % 2], len(text)) for n, text in enumerate(texts, 1)]
    return spark.createDataFrame([*rows, (7, texts[0], "en", "a", 1), (8, None, None, None, None)], LAYOUT).repartition(2)


@pytest.fixture(scope="module")
def wide(plain):
    return plain.withColumns({name: F.concat(F.lit(f"{name} of "), F.col("doc_id")) for name in EXTRA})


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def words():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def learned_rules(docs):
    return rules.fit_ratios(docs, docs.select("doc_id").where("doc_id < 3"), buckets=64)


def labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))


OPERATORS = {
    "languages": lambda docs: language.identify(docs, language.build_dictionaries(language.sample_passages(docs))),
    "mix": lambda docs: mixing.mix(docs).select("doc_id", "text"),
    "mixed sizes": mixing.mixed_sizes,
    "credentials": credentials.find_secrets,
    "quality": lambda docs: quality.score_quality(docs, quality.train(docs, labels(docs))),
    "lines": lines.drop_repeated_lines,
    "clean documents": lambda docs: lines.clean_documents(docs).select("doc_id", "text"),
    "rules": lambda docs: rules.measure(docs, learned_rules(docs)).select("doc_id", "_rules"),
    "good documents": lambda docs: rules.keep_good(docs, learned_rules(docs)).select("doc_id", "text"),
    "near duplicates": minhash.near_duplicates,
    "packing": lambda docs: packing.pack(docs, ranks()).select("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
    "search": lambda docs: search.search(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    "token counts": lambda docs: tokens.count_tokens(docs, words()),
}


def bag(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_change_nothing(plain, wide, name):
    assert bag(OPERATORS[name](wide)) == bag(OPERATORS[name](plain)) != []


@pytest.mark.parametrize("name", OPERATORS)
def test_a_table_without_rows_gives_none(plain, name):
    assert bag(OPERATORS[name](plain.limit(0))) == []


def test_whole_rows_keep_their_extra_columns(wide):
    names = [name for name in wide.columns if name != "text"]
    rows = set(bag(wide.select(names)))
    for result in (mixing.mix(wide), lines.clean_documents(wide), rules.keep_good(wide, learned_rules(wide))):
        assert result.columns == wide.columns
        assert set(bag(result.select(names))) <= rows


def test_one_of_equal_rows_stays_in_the_pipeline(spark, wide):
    twice = wide.unionByName(wide)
    kept = corpus_pipeline.keep_one_of_each_group(spark, twice, None)
    assert kept.columns == wide.columns
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [1, 2, 3, 4, 5, 6, 8]
    cleaned = corpus_pipeline.drop_shared_lines(spark, wide, None).collect()
    assert sum(SHARED in (r.text or "") for r in cleaned) == 1 and {r.n_lines for r in cleaned} == {f"n_lines of {n}" for n in range(1, 9)}


def test_pipeline_keeps_one_of_two_texts_that_share_no_band(spark):
    words = [f"w659x{i}" for i in range(12)]  # six of eight shingles in common, yet no band
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:10]))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, None).collect()] == [1]


def test_pipeline_compares_every_text_of_a_repeated_id(spark):
    texts = [[f"w{n}x{i}" for i in range(40)] for n in range(4)]
    rows = [(1, " ".join(words)) for words in texts] + [(n + 2, " ".join(words[:38])) for n, words in enumerate(texts)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), None)
    assert [r.doc_id for r in kept.collect()] == [1, 1, 1, 1]

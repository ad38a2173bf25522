"""The corpus operators with production parameters over the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame over the whole table.
"""

import os

from pyspark.sql import functions as F

from tripkit.llm import (
    credentials, language, lines, minhash, mixing, packing, pages, quality, rules, search, tokens, vectors, whitening)
from tripkit.llm.shared import id_remainder
from tripkit.sources.tables import read_table

#: A vocabulary as ranks, in the folder that TOKENIZER_DIR names.
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The vocabulary that token counts are for, in the same folder.
WORDS_FILE = "word_bpe_49k.json"


def _held_out(scored, divisor, remainder):
    held_out = F.coalesce(id_remainder("doc_id", divisor) == remainder, F.lit(False))
    return scored.withColumn("held_out", held_out)


def trusted_documents(spark, data_dir):
    """Ids of documents labelled as good."""
    return read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def document_languages(spark, data_dir):
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    passages = language.sample_passages(docs.where(id_remainder("doc_id", 5) != 0))
    found = language.identify(docs, language.build_dictionaries(passages))
    return _held_out(found, 5, 0).select("doc_id", "held_out", "lang_pred", "score", "confident")


def source_mix(spark, data_dir):
    """How many words of each document a mix by source weights takes."""
    return mixing.mixed_sizes(read_table(spark, data_dir, "documents"))


def document_secrets(spark, data_dir):
    """Credentials in every document."""
    return credentials.find_secrets(read_table(spark, data_dir, "documents"))


def document_quality(spark, data_dir):
    """Quality scores of all documents, learned from two thirds of the labels."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = quality.train(docs, labels.where(id_remainder("doc_id", 3) != 1))
    return _held_out(quality.score_quality(docs, model), 3, 1).select("doc_id", "held_out", "score", "predicted")


def document_lines(spark, data_dir):
    """What every document keeps when lines shared by three or more go."""
    found = lines.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", "kept_sha256")


def vector_groups(spark, data_dir):
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def document_rules(spark, data_dir):
    """Measures and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    ratios = rules.fit_ratios(docs, trusted_documents(spark, data_dir))
    return rules.measure(docs, ratios).select("doc_id", "_rules.*")


def page_texts(spark, data_dir):
    """The main text of every web page."""
    return pages.main_text(read_table(spark, data_dir, "pages"))


def document_groups(spark, data_dir):
    """Groups of documents that share three quarters of their five-word shingles."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_sequences(spark, data_dir):
    """Where every token of every document lies in sequences of 2048."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def vector_components(spark, data_dir):
    """The 32 main components of every embedding, whitened over all of them."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def benchmark_matches(spark, data_dir):
    """The 20 documents that match each benchmark item best."""
    return search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_tokens(spark, data_dir):
    """The number of tokens of every document, and where those beyond 2048 can be cut."""
    docs = read_table(spark, data_dir, "documents")
    return tokens.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORDS_FILE))

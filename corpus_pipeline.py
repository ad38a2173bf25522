"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``; its result is written as Parquet and read
again as the ``docs`` of the next one.
"""

import os

from pyspark.sql import functions as F

from tripkit.llm import lines, minhash, mixing, packing, queries, rules
from tripkit.llm.shared import stored
from tripkit.sources.tables import read_table


def keep_good_documents(spark, docs, data_dir):
    """Documents that pass the quality rules."""
    return rules.keep_good(docs, rules.fit_ratios(docs, queries.trusted_documents(spark, data_dir)))


def drop_shared_lines(spark, docs, data_dir):
    """Documents without the lines that they share with others."""
    return lines.clean_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark, docs, data_dir):
    """One document of each group of near duplicates, and one of several equal rows.

    Documents without an id stay. Only ids that leave or repeat are joined with the texts.
    """
    marks = minhash.near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.bool_or("kept").alias("stays"), (F.count("doc_id") > 1).alias("repeats"))
    marks = stored(marks.where("not stays or repeats"), "leaving-documents")
    repeated = docs.join(marks.where("stays").select("doc_id"), "doc_id", "left_semi").dropDuplicates()
    return docs.join(marks.select("doc_id"), "doc_id", "left_anti").select(docs.columns).unionByName(repeated)


def mix_sources(spark, docs, data_dir):
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def pack_sequences(spark, docs, data_dir):
    """Pieces of documents, placed in sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS_FILE))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark, sf_dir):
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

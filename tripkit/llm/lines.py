"""Removing lines that repeat across documents.

Lines are normalised and hashed, the documents of each hash counted, and hashes found in
too many documents lose their lines everywhere but in one document. Only hashes and ids
are counted and joined; a text moves once, to meet the list of its lines to drop.
"""

import hashlib

import xxhash
from pyspark.sql import functions as F

from tripkit.llm.shared import map_texts

_BLANKS = b" \t\n\x0b\x0c\r"


def split_lines(text, least_length):
    """The lines of a text, and per line its key's hash, or None where the key is short.

    The key is the line without ASCII blanks at its ends, A-Z in lower case. Hashes have
    128 bits, so that two lines of a very large corpus do not meet by chance.
    """
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    hashes = []
    for line in lines:
        key = line.strip(_BLANKS).lower()
        long_enough = len(key) >= least_length and (
            len(key) >= 4 * least_length or len(key.decode("utf-8", "surrogatepass")) >= least_length)
        hashes.append(xxhash.xxh3_128_digest(key) if long_enough else None)
    return lines, hashes


def repeated_lines(docs, key="doc_id", text="text", least_length=20, least_docs=3):
    """Per document, the hashes of the lines it loses, as one binary ``drops``.

    A line found in at least ``least_docs`` documents stays only in the one with the
    largest id. Each document counts once for a line, and rows with equal ids are one
    document; rows without an id neither count nor lose lines.
    """

    def distinct_hashes(texts):
        return ([sorted(set(split_lines(t, least_length)[1]) - {None}) for t in texts],)

    held = map_texts(docs.where(F.col(key).isNotNull()), (key,), distinct_hashes, "lines array<binary>", text)
    held = held.select(F.col(key).alias("doc"), F.explode("lines").alias("line"))
    common = (
        held.groupBy("line").agg(F.countDistinct("doc").alias("docs"), F.max("doc").alias("last"))
        .where(F.col("docs") >= least_docs).select("line", "last")
    )
    return (
        held.join(common, "line").where(F.col("doc") != F.col("last"))
        .groupBy("doc").agg(F.collect_set("line").alias("drops"))
    )


def drop_repeated_lines(docs, keep=("doc_id",), key="doc_id", text="text", least_length=20, least_docs=3):
    """Every document without its repeated lines.

    Returns the ``keep`` columns with ``kept_text``, ``n_lines`` (before), ``n_dropped``
    and ``kept_sha256`` of the kept text. The other lines stay as they are, joined by a
    line feed. A null or empty text is one empty line. A document may lose all lines; its
    text is then empty.
    """
    return _kept_lines(docs, keep, key, text, least_length, least_docs).select(
        "kept.*", "kept_text", "n_lines", "n_dropped", "kept_sha256")


def clean_documents(docs, key="doc_id", text="text", **options):
    """The rows and columns of ``docs``, whatever their names, without the repeated lines in the text."""
    others = [c for c in docs.columns if c != text]
    kept = _kept_lines(docs, others, key, text, **options)
    return kept.select(*(F.col("kept_text").alias(c) if c == text else F.col(f"kept.`{c}`") for c in docs.columns))


def _kept_lines(docs, keep, key, text, least_length=20, least_docs=3):
    """What ``drop_repeated_lines`` returns, with the ``keep`` columns as one struct ``kept``."""
    drops = repeated_lines(docs, key, text, least_length, least_docs).alias("drops")
    joined = docs.alias("docs").join(drops, F.col(f"docs.`{key}`") == F.col("drops.doc"), "left")
    both = joined.select(
        F.struct(*(F.col(f"docs.`{c}`") for c in keep)).alias("kept"),
        F.struct(F.col(f"docs.`{text}`").alias("text"), "drops.drops").alias("both"))

    def keep_rest(rows):
        columns = [], [], [], []
        for row in rows:
            lines, hashes = split_lines(row["text"], least_length)
            dropped = set(row["drops"] or ())
            kept = b"\n".join(line for line, h in zip(lines, hashes) if h is None or h not in dropped)
            n_dropped = sum(h is not None and h in dropped for h in hashes)
            cells = kept.decode("utf-8", "surrogatepass"), len(lines), n_dropped, hashlib.sha256(kept).hexdigest()
            for column, cell in zip(columns, cells):
                column.append(cell)
        return columns

    layout = "kept_text string, n_lines long, n_dropped long, kept_sha256 string"
    return map_texts(both, ("kept",), keep_rest, layout, "both")

"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language gets a raw
zstandard dictionary of sampled passages; a text is cut into blocks, every block is
compressed with each dictionary, and the language with the fewest bytes wins.
"""

import zstandard
from pyspark.sql import functions as F

from tripkit.llm.shared import map_texts

UNDETERMINED = "und"


def sample_passages(docs, text="text", lang="lang", passages=256, width=1000):
    """Up to ``passages`` passages of ``width`` characters for each language.

    Texts fall into ``passages`` slots by their hash and each slot keeps one, so the
    sample is bounded, spread over the whole table and the same on every run. Rows
    without a language or text are left out. Returns ``{language: [passage, ...]}``, the
    language with the most rows first.
    """
    order = F.xxhash64(text)
    room = F.greatest(F.length(text) - width, F.lit(1))
    start = 1 + F.pmod(F.shiftright(order, 20), room)
    rows = (
        docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
        .select(
            F.col(lang).alias("lang"),
            F.pmod(order, F.lit(passages)).alias("slot"),
            order.alias("order"),
            F.substring(F.col(text), start.cast("int"), F.lit(width)).alias("passage"),
        )
        .groupBy("lang", "slot")
        .agg(F.min_by("passage", "order").alias("passage"), F.count(F.lit(1)).alias("docs"))
    )
    found, docs_in = {}, {}
    for row in sorted(rows.collect(), key=lambda r: (r.lang, r.slot)):
        found.setdefault(row.lang, []).append(row.passage)
        docs_in[row.lang] = docs_in.get(row.lang, 0) + row.docs
    return {k: found[k] for k in sorted(found, key=lambda k: (-docs_in[k], k))}


def build_dictionaries(passages):
    """One raw dictionary per language from ``{language: [passage, ...]}``.

    A passage that compresses better with another language's dictionary is quoted
    foreign text: it is left out of the final dictionaries.
    """
    first = {k: _joined(v) for k, v in passages.items()}
    if len(first) < 2:
        return first
    halves = [
        Scorer({k: _joined(v[side::2]) for k, v in passages.items()}) for side in (1, 0)
    ]
    own = {
        k: [p for i, p in enumerate(v) if halves[i % 2].rank(p)[0][1] == k]
        for k, v in passages.items()
    }
    return {k: _joined(own[k]) or first[k] for k in passages}


def _joined(passages):
    return "\n".join(passages).lower().encode("utf-8", "surrogatepass")


class Scorer:
    """Compressed sizes of a text under every language's dictionary, ignoring case.

    Short texts are compressed at a high level, which finds matches of three bytes:
    at the fast level they often come out equally long under every dictionary.
    """

    def __init__(self, dictionaries, level=3, short_level=12, block=4096, short=400):
        self.block, self.short = block, short
        self.fast, self.fine = (
            {lang: _compressor(raw, at) for lang, raw in dictionaries.items()}
            for at in (level, short_level)
        )

    def rank(self, text):
        """``[(bytes, language), ...]``, smallest first; ties go to the earlier dictionary."""
        raw = text.lower().encode("utf-8", "surrogatepass")
        blocks = [raw[i : i + self.block] for i in range(0, len(raw), self.block)]
        chosen = self.fine if len(raw) <= self.short else self.fast
        sizes = ((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in chosen.items())
        return sorted(sizes, key=lambda pair: pair[0])


def _compressor(raw, level):
    options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if len(raw) >= 8:  # shorter content cannot serve as a dictionary
        primed = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primed.precompute_compress(level=level)
        options["dict_data"] = primed
    return zstandard.ZstdCompressor(level=level, **options)


def identify(docs, dictionaries, keep=("doc_id",), text="text", narrow=0.01):
    """The language of every whole text.

    Returns the ``keep`` columns with ``lang_pred``, ``score`` and ``confident``. The
    margin is the share of bytes that the best dictionary saves over the second best;
    ``score`` maps it to 0..1, with 0.5 at the margin ``narrow``. Narrower decisions are
    rejected: ``confident`` is false and ``lang_pred`` only names the closest language.
    A null text, or one without a letter, gives ``und`` with score 0. With a single
    known language the margin is taken as full.
    """

    def predict(texts, cache={}):
        scorer = cache.get("scorer") or cache.setdefault("scorer", Scorer(dictionaries))
        found, scores, confident = [], [], []
        for value in texts:
            if not dictionaries or not any(map(str.isalpha, value or "")):
                found.append(UNDETERMINED), scores.append(0.0), confident.append(False)
                continue
            ranked = scorer.rank(value)
            margin = 1 - ranked[0][0] / ranked[1][0] if len(ranked) > 1 else 1.0
            found.append(ranked[0][1])
            scores.append(margin / (margin + narrow))
            confident.append(margin >= narrow)
        return found, scores, confident

    return map_texts(docs, keep, predict, "lang_pred string, score double, confident boolean", text)

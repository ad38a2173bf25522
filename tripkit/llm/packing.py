"""Packing tokenised documents into sequences of a fixed length with little padding.

A document longer than a sequence fills whole sequences by itself; what remains is
shorter than one. Remainders are packed by minimum bin slack: the largest one opens a
sequence, and a subset-sum over the lengths still waiting finds the set that comes
closest to filling it. If even the best set leaves a gap, one more remainder is cut.
"""

import base64
import json
import os
import zlib
from array import array
from collections import defaultdict
from functools import cached_property

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tripkit.llm.shared import batch_slices

END_OF_DOCUMENT = 1

#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def load_encoding(ranks_file):
    """The byte-level BPE of a vocabulary given as ranks.

    The tokens that the vocabulary adds to them, such as ``<|endoftext|>``, stand in the
    JSON file of the same name.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(f"{os.path.splitext(ranks_file)[0]}.json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    # The ranks may list an added token as plain text; that is its id all the same.
    ranks = {token: rank for token, rank in ranks.items() if rank not in added.values()}
    return tiktoken.Encoding(
        os.path.basename(ranks_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


class Encoder:
    """Token ids of whole texts, by a vocabulary's ranks."""

    def __init__(self, ranks_file):
        self.ranks_file, self.fast = ranks_file, load_encoding(ranks_file)

    @cached_property
    def thorough(self):
        return Tokenizer.from_file(f"{os.path.splitext(self.ranks_file)[0]}.json")

    def encode(self, text):
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:  # about a million blanks in a row exceed its stack
            return self.thorough.encode(text, add_special_tokens=False).ids


def best_fill(counts, gap):
    """The multiset of waiting lengths whose sum comes closest to ``gap`` from below.

    ``counts`` maps a length to how many wait. Bit ``s`` of a bitset says that some set
    sums to ``s``; each length is added as often as it waits. The steps are kept, and the
    best sum is traced back through them. Returns ``{length: times}``.
    """
    reach, steps, full = 1, [], (1 << (gap + 1)) - 1
    for length in sorted((n for n in counts if n <= gap), reverse=True):
        for _ in range(min(counts[length], gap // length)):
            wider = (reach | reach << length) & full
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> gap & 1:
            break
    left, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, before in reversed(steps):
        if not before >> left & 1:  # this sum needed the step
            chosen[length] += 1
            left -= length
    return chosen


class Packer:
    """Packs pieces into numbered sequences; pieces are tuples that end in their ids."""

    def __init__(self, capacity, first_sequence):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting = defaultdict(list)
        self.tokens = 0

    def add(self, document, ids):
        """Take a document's ids (bytes); yields the sequences that it fills alone."""
        size, width = len(ids) // 4, 4 * self.capacity
        whole = size // self.capacity
        for k in range(whole):
            yield self._place(document, size, k * self.capacity, ids[k * width : (k + 1) * width], 0)
            self.sequence += 1
        if size % self.capacity:
            self._wait(document, size, whole * self.capacity, ids[whole * width :])

    def _wait(self, document, size, start, ids):
        self.waiting[len(ids) // 4].append((document, size, start, ids))
        self.tokens += len(ids) // 4

    def _take(self, length):
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
        self.tokens -= length
        return piece

    def _place(self, document, size, start, ids, offset):
        return document, start, len(ids) // 4, zlib.crc32(ids), size, self.sequence, offset

    def drain(self, keep_tokens=0):
        """Pack waiting pieces until at most ``keep_tokens`` tokens wait."""
        while self.tokens > keep_tokens:
            members = [self._take(max(self.waiting))]
            gap = self.capacity - len(members[0][3]) // 4
            for length, times in best_fill({n: len(p) for n, p in self.waiting.items()}, gap).items():
                members += (self._take(length) for _ in range(times))
                gap -= length * times
            if gap and self.waiting:  # every waiting piece is longer than the gap
                document, size, start, ids = self._take(min(self.waiting))
                members.append((document, size, start, ids[: 4 * gap]))
                self._wait(document, size, start + gap, ids[4 * gap :])
            offset = 0
            for document, size, start, ids in members:
                yield self._place(document, size, start, ids, offset)
                offset += len(ids) // 4
            self.sequence += 1


def pack(docs, ranks_file, key="doc_id", text="text", capacity=2048, pool_tokens=4_000_000):
    """Tokenise whole documents and pack all their tokens.

    ``ranks_file`` is the vocabulary as ranks, beside its JSON file. A document is its text's ids and the end
    mark 1; a null text is empty, so its document is the mark alone. Returns a row per
    piece: the key, ``start`` (ids of the document before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``. Each id lies in exactly one piece.

    Every task packs the documents it reads, so no text is shuffled; all its sequences
    but the last are full. A task numbers its sequences from its partition's own range.
    At most ``pool_tokens`` wait at a time, which bounds the memory of a task.
    """
    rows = docs.select(key, F.col(text).alias("text"))
    layout = T.StructType([
        rows.schema[key],
        *T.StructType.fromDDL(
            "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long").fields,
    ])
    mark = array("I", [END_OF_DOCUMENT]).tobytes()

    def run(batches):
        encoder = Encoder(ranks_file)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for part in batch_slices(batch, 1):
                placed = []
                for document, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = array("I", encoder.encode(value or "")).tobytes()
                    placed += packer.add(document, ids + mark)
                    if packer.tokens > pool_tokens:
                        placed += packer.drain(pool_tokens // 2)
                yield from _batches(placed, kind)
        if kind is not None:
            yield from _batches(list(packer.drain()), kind)

    def _batches(placed, kind):
        if placed:
            kinds = [kind, *[pa.int64()] * 6]
            columns = [pa.array(values, k) for values, k in zip(zip(*placed), kinds)]
            yield pa.RecordBatch.from_arrays(columns, layout.names)

    return rows.mapInArrow(run, layout)

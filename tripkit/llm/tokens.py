"""Token counts of every prefix of a text, by dynamic programming.

Byte-pair encoding has a useful property: the tokens of a text, cut at a border between
two of them, are also the tokens of the part before it. So the last token of each prefix
follows from the last tokens of shorter ones: it is the only known token whose left
neighbour would not merge into it. One pass over a word gives the exact number of tokens
at all its prefixes, and running sums over the words give it for the whole text. Limits
and cuts are then looked up; nothing is encoded again.
"""

import json
import re
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate, islice
from math import inf
from unicodedata import is_normalized

import ahocorasick
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripkit.llm.shared import map_texts

#: No token spans an ASCII blank.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = re.compile(r"\s\s")
#: Words, pieces of words and pairs of tokens that a worker remembers, and the longest text among them.
REMEMBERED, LONGEST_REMEMBERED = 2**19, 64


class Known(dict):
    """Remembers what ``count`` gives for short texts; starts afresh when full."""

    def __init__(self, count):
        super().__init__()
        self.count = count

    def __missing__(self, text):
        found = self.count(text)
        if len(text) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = found
        return found


class PairMerges:
    """The merges of a byte-pair vocabulary: which tokens can stand side by side."""

    def __init__(self, model):
        pairs = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.parts = {"".join(pair): pair for pair in pairs}
        if len(self.parts) < len(pairs):
            raise ValueError("a token of this vocabulary arises from several merges")
        self.border = lru_cache(None)(self._border)
        self.stay_apart = lru_cache(REMEMBERED)(lambda left, right: self.first_merge(left, right) is None)
        tokens, mark = [token for token in model["vocab"] if self.arises(token)], model["end_of_word_suffix"] or ""
        inner = {token: token for token in tokens if not mark or not token.endswith(mark)}
        final = {token.removesuffix(mark): token for token in tokens if token.endswith(mark)}
        self.final, self.longest = final, max(map(len, final))
        #: Finds all tokens that can stand inside a piece.
        self.inner = ahocorasick.Automaton()
        for token in inner:
            self.inner.add_word(token, token)
        self.inner.make_automaton()

    def _border(self, token, side):
        """The symbols at one end of a token as it is built, each with the merge that ends it."""
        steps, until = [], inf
        while token in self.parts:
            steps.append((token, until))
            pair = self.parts[token]
            token, until = pair[side], self.ranks[pair]
        return ((token, until), *reversed(steps))

    def first_merge(self, left, right):
        """The first pair that merges across the border of two tokens; None if none does."""
        before, after = self.border(left, -1), self.border(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = before[i], after[j]
            rank = self.ranks.get((x, y), inf)
            # Of equal pairs, the leftmost merges first.
            if rank < x_until and rank <= y_until:
                return x, y
            if x_until == y_until == inf:
                return None
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def arises(self, token):
        """Whether encoding a token's own text gives that token."""
        pair = self.parts.get(token)
        return pair is None or (self.first_merge(*pair) == pair and all(map(self.arises, pair)))

    def extend(self, piece):
        """The last token and the number of tokens of each prefix that more text follows."""
        stay_apart = self.stay_apart
        last, counts, known = [None], [0], -1
        for at, token in self.inner.iter(piece):
            if known < at:
                start = at + 1 - len(token)
                if not start or stay_apart(last[start], token):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    known = at
        return last, counts

    def close(self, piece, end, last, counts):
        """The number of tokens of a prefix that is a piece of its own: its last token ends it."""
        for start in range(max(0, end - self.longest), end):
            token = self.final.get(piece[start:end])
            if token and (not start or self.stay_apart(last[start], token)):
                return counts[start] + 1

    def count(self, piece):
        return self.close(piece, len(piece), *self.extend(piece))

    def count_prefixes(self, piece):
        """The number of tokens of each prefix of a piece, each taken as a piece of its own."""
        known = self.extend(piece)
        return [self.close(piece, end, *known) for end in range(1, len(piece) + 1)]


class PrefixCounter:
    """Counts the tokens of texts and of their prefixes as the vocabulary's tokenizer does."""

    def __init__(self, vocabulary_file):
        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(vocabulary_file, encoding="utf-8") as file:
            layout = json.load(file)
        self.merges = PairMerges(layout["model"])
        added = "|".join(re.escape(token["content"]) for token in layout["added_tokens"])
        self.added = re.compile(f"({added})" if added else "(?!)()")
        self.split = regex.compile(layout["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.pieces, self.words = Known(self.merges.count), Known(self.count_word)

    def _pieces(self, text):
        """A text in the tokenizer's normal form, and its pieces with their places."""
        if text.isascii() and text.isprintable():
            # The same as below, without the cost of calling the library for every word.
            normal = text.lower()
            return normal, [(found.group(), found.span()) for found in self.split.finditer(normal)]
        normal = self.tokenizer.normalizer.normalize_str(text)
        return normal, self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)

    def count_word(self, word):
        """The number of tokens of a word."""
        parts = self.added.split(word)
        return len(parts) // 2 + sum(self.pieces[piece] for part in parts[::2] for piece, _ in self._pieces(part)[1])

    def inside_word(self, word):
        """The number of tokens of each prefix of a word.

        None where the tokenizer's normal form has another length, or the word holds a special
        token: its characters have no places of their own there.
        """
        normal, pieces = self._pieces(word)
        if self.added.search(word) or len(normal) != len(word) or not is_normalized("NFC", word) or SPACES.search(word):
            return None
        counts, before = [], 0
        for piece, (start, end) in pieces:
            counts += [before] * (start - len(counts))  # characters that the tokenizer drops
            inside = self.merges.count_prefixes(piece)
            if len(piece) > end - start:  # a character of several bytes counts at its last one
                inside = [inside[at - 1] for at in accumulate(len(c.encode()) for c in normal[start:end])]
            if normal[start] == "'" and normal[start + 1 : end].isalpha():
                # Cut short, a contraction such as 'll falls into single characters.
                inside[:-1] = range(1, end - start)
            counts += [before + n for n in inside]
            before = counts[-1]
        return counts + [before] * (len(normal) - len(counts))

    def prefixes(self, text):
        return Prefixes(self, text or "")


class Prefixes:
    """The token counts of all prefixes of one text."""

    def __init__(self, counter, text):
        self.counter, self.text = counter, text
        self.words = WORD.findall(text)
        #: The tokens before each word, and those of the whole text.
        self.sums = list(accumulate(map(counter.words.__getitem__, self.words), initial=0))

    @property
    def total(self):
        return self.sums[-1]

    def at(self, length):
        """The number of tokens of the first ``length`` characters."""
        whole, part = 0, ""
        for whole, found in enumerate(WORD.finditer(self.text, 0, length)):
            part = found.group()
        return self.sums[whole] + (self.counter.count_word(part) if part else 0)

    def longest(self, budget):
        """The length of the longest prefix with at most ``budget`` tokens.

        It ends inside a word only if that word's characters have places in the tokenizer's
        normal form.
        """
        if self.total <= budget:
            return len(self.text)
        at = bisect_right(self.sums, budget) - 1
        start = next(islice(WORD.finditer(self.text), at, None)).start()
        inside = self.counter.inside_word(self.words[at]) or []
        return start + max((i for i, n in enumerate(inside, 1) if self.sums[at] + n <= budget), default=0)


@lru_cache(1)
def shared_counter(vocabulary_file):
    """One counter per worker, which keeps the words it knows from task to task."""
    return PrefixCounter(vocabulary_file)


def count_tokens(docs, vocabulary_file, key="doc_id", text="text", limit=2048):
    """Exact token counts of whole texts, and where to cut those beyond ``limit``.

    Returns per row the key, ``n_bytes`` (of the text in UTF-8), ``n_tokens`` (without begin
    and end marks), ``over_limit`` and ``fitting_chars``: the length of the longest prefix
    that has at most ``limit`` tokens. The names of special tokens inside a text count as
    those tokens.

    A null text counts as empty: no bytes, no tokens. Repeated rows and keys each get a
    row, null keys too; other columns are ignored, and an empty table gives no rows.
    """
    def count(texts):
        counter = shared_counter(vocabulary_file)
        found = [counter.prefixes(value) for value in texts]
        return (
            [len((value or "").encode()) for value in texts],
            [prefixes.total for prefixes in found],
            [prefixes.total > limit for prefixes in found],
            [prefixes.longest(limit) for prefixes in found],
        )

    rows = docs.select(key, F.col(text).alias("text"))
    return map_texts(rows, [key], count, "n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")

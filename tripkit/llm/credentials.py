"""Finding secrets in texts: fixed patterns, and strings that do not compress in context.

A random credential costs nearly its full length in compressed bytes, whatever stands
around it; a long identifier or path repeats the code around it or common names and
costs little. Candidates next to a word such as ``auth`` are measured that way. Other
copies of a candidate do not count as its context.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import zstandard

from tripkit.llm.shared import map_texts

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "novel")

ASSIGNED_WORDS = "password", "passwd", "secret", "token", "api_key", "apikey"
ASSIGNMENT = re.compile(
    "(" + "|".join(ASSIGNED_WORDS) + r""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
#: Runs shorter than 24 never count, so the length is part of the pattern. With the first
#: character on its own, ``re`` skips quickly to where a run can start.
HEX_RUN = re.compile(r"[0-9a-f][0-9a-f]{23,}")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: Identifiers and paths made of words, such as ``KeyboardInterruptHandler``: short ones hardly compress either.
WORDS = re.compile(r"(?:[A-Z]?[a-z]{2,}|[A-Z]{2,5}(?=[A-Z][a-z]|[/_=+-]|$)|[/_=+-])+")
SENSITIVE_WORDS = (
    "auth", "bearer", "cred", "key", "passphrase", "passwd", "password", "private", "pwd", "secret", "signature", "token")
SENSITIVE = re.compile("|".join(SENSITIVE_WORDS), re.IGNORECASE | re.ASCII)

#: Common identifiers and settings; text that repeats them is not novel.
IDENTIFIERS = (
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 access_token "
    "api_key application authentication authorization Authorization: Bearer Basic "
    "client_id client_secret config configuration connection_string container controller "
    "credentials database default_value deployment description development document "
    "element endpoint environment example exception execute export function generate "
    "get_secret_value handler identifier implementation import index instance integer "
    "interface internal key_name kubernetes localhost manager message method module "
    "namespace object organization package parameter password_hash permission placeholder "
    "private_key process production profile project properties provider public_key "
    "refresh_token register request resource response return secret_name security server "
    "service session settings signature source_code storage string subscription template "
    "test_user timestamp token_type transaction undefined user_name username validation "
    "value variable version your_api_key_here changeme xxxxxxxxxxxxxxxx 1234567890123456"
)


class NoveltyScanner:
    """Marginal compressed bytes of a candidate after the text around it."""

    def __init__(self, identifiers=IDENTIFIERS, around=1024, near=48, least=0.7):
        self.around, self.near, self.least = around, near, least
        primed = zstandard.ZstdCompressionDict(
            identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primed.precompute_compress(level=3)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)

    def novelty(self, context, candidate):
        """Compressed bytes that the candidate adds to its context, per byte of its own."""
        base = context.encode("utf-8", "surrogatepass")
        added = candidate.encode()
        more = len(self.compressor.compress(base + added)) - len(self.compressor.compress(base))
        return more / len(added)

    def context(self, text, start, end):
        """The text around a candidate, without other copies of it and without unrelated candidates.

        Those share no four characters with it: they can't repeat it, but a list of random
        strings would make the characters of each look common.
        """
        value, size = text[start:end], end - start
        first, last = max(0, start - self.around), min(len(text), end + self.around)
        # A copy that the border would cut goes as a whole.
        cut = text.find(value, max(0, first - size + 1), min(start, first + size - 1))
        if cut >= 0:
            first = cut + size
        cut = text.find(value, max(end, last - size + 1), last + size - 1)
        if cut >= 0:
            last = cut
        parts = {value[i : i + 4] for i in range(size - 3)}
        return CANDIDATE.sub(
            lambda m: m.group() if any(p in m.group() for p in parts) else "",
            text[first:start].replace(value, "") + text[end:last].replace(value, ""))

    def spans(self, text, taken):
        """Incompressible candidates in a sensitive context that touch no span in ``taken``.

        A context is sensitive after a telling word, and after another secret: the lines of
        a key and the entries of a list follow each other. Once a string is found novel, all
        its occurrences are listed.
        """
        if not _may_hold(text, SENSITIVE_WORDS) or not (text.isascii() or SENSITIVE.search(text)):
            return []
        candidates, novel, last = [], set(), -self.near - 1
        ends = sorted(e for _, _, e in taken)
        starts = sorted((s, e) for _, s, e in taken)
        reach = list(accumulate((e for _, e in starts), max, initial=0))  # how far the first spans extend
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            value = m.group()
            if value.isdigit() or not _mixed(value):
                continue
            if reach[bisect_left(starts, (end,))] > start:
                continue
            candidates.append((value, start, end))
            before = bisect_right(ends, start)
            secret = max(last, ends[before - 1] if before else last)
            if value not in novel:
                if start - secret > self.near and not SENSITIVE.search(text, max(0, start - self.near), start):
                    continue
                if self.novelty(self.context(text, start, end), value) < self.least:
                    continue
                novel.add(value)
            last = end
        return [("novel", start, end) for value, start, end in candidates if value in novel]


def _may_hold(text, words):
    """Whether one of ``words`` (lower case, ASCII) may occur in a text, in any case.

    Much faster than a pattern that ignores case, and certain for ASCII texts. In others,
    a letter such as the Kelvin sign also turns into an ASCII one.
    """
    lowered = text.lower()
    return any(word in lowered for word in words)


def _mixed(value):
    """Whether a string has digits, or letters of both cases that do not form words."""
    if any(c.isdigit() for c in value):
        return True
    return value != value.lower() and value != value.upper() and not WORDS.fullmatch(value)


def pattern_spans(text):
    """Spans of the fixed patterns as (kind, start, end), end exclusive."""
    found = []
    if _may_hold(text, ASSIGNED_WORDS):
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m.group(2)) >= 6]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m.group()) >= 20]
    found += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    return found


def describe(spans):
    """``kind:start:end`` in order of start, then kind, joined by commas."""
    ordered = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def find_secrets(docs, keep=("doc_id",), text="text", **scan):
    """Secrets in every whole text.

    Returns the ``keep`` columns with the number of spans of each fixed pattern
    (``n_assign``, ``n_access``, ``n_hex``), ``base_sha256`` (of those spans' list) and
    ``spans``, the list of all spans with code point offsets. ``scan`` are options of
    ``NoveltyScanner``. A null text counts as empty: no spans.
    """

    def scan_texts(texts, cache={}):
        scanner = cache.get("scanner") or cache.setdefault("scanner", NoveltyScanner(**scan))
        columns = [], [], [], [], []
        for value in texts:
            value = value or ""
            base = pattern_spans(value)
            kinds = [kind for kind, _, _ in base]
            row = (
                kinds.count("assign"), kinds.count("access"), kinds.count("hex"),
                hashlib.sha256(describe(base).encode()).hexdigest(),
                describe(base + scanner.spans(value, base)),
            )
            for column, cell in zip(columns, row):
                column.append(cell)
        return columns

    layout = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(docs, keep, scan_texts, layout, text)

"""Secrets in text: known patterns, and random-looking strings by their entropy.

Entropy is measured in a window that slides over each long unbroken string, with a limit
for each alphabet: hexadecimal digits, letters of one case, and letters of both.  Long
words, paths and identifiers reach these limits too, but consist of letter pairs that
are common in words.  A step changes two character counts and two pairs, and the result
follows from the change, so long strings cost no more per character than short ones.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import islice, takewhile
from math import log2
from string import ascii_letters, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.batches import id_and_text, slices, texts_of

SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

# Strings worth measuring: unbroken and long.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
DIGIT = re.compile(r"[0-9]")
HEX_DIGITS = frozenset("0123456789abcdefABCDEF")
WINDOW = 20
# Bits per character a window must exceed: hexadecimal digits, letters of one case, of both.
# Of windows of uniformly random characters, at most about 1 in 500 stay below.
HEX_BITS, ONE_CASE_BITS, BASE64_BITS = 2.75, 3.15, 3.45
# Random-looking strings that are no secrets: UUIDs, repeats of a short pattern, and numbers.
UUID = re.compile(r"(?ai)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")
ALLOWED = (re.compile(r"(.{1,8}?)\1{2,}.{0,8}"), re.compile(r"[0-9_+/=-]+"))
# Each letter with those that often follow it in English, French, German and Spanish words and in names in code.
FOLLOWERS = (
    "aabcdgilmnprstu baelo caehiklort daeios eacdefgilmnopqrstuvxz faefior gaer haeiot iacdeglmnoprstvz ja ke ladeilostuy maeiop "
    "nacdegiostuv oabcdilmnoprstuw paefiloprty qu racdegimorstuy sacehiopstu tacehioprstuyz uabelmnprstx vaei wi xt yp zeu"
)


def pair_scores() -> dict[str, int]:
    """1 for pairs usual in words and numbers, -1 for other pairs of letters and digits."""
    scores = {a + b: -1 for a in ascii_letters + digits for b in ascii_letters + digits}
    scores |= {a + b: 1 for a in digits for b in digits}
    for first, *following in FOLLOWERS.split():
        for b in following:
            scores |= dict.fromkeys((first + b, first.upper() + b, first.upper() + b.upper()), 1)
    return scores


_PAIRS = pair_scores()
_PART = [0.0] + [n / WINDOW * log2(n / WINDOW) for n in range(1, WINDOW + 1)]


def windows(text: str) -> Iterator[tuple[float, int]]:
    """Shannon entropy in bits per character, and sum of pair scores, of each window of ``text``."""
    counts: dict[str, int] = {}
    entropy, score = 0.0, 0
    for i, char in enumerate(text):
        if i >= WINDOW:
            gone = text[i - WINDOW]
            n = counts[gone]
            counts[gone] = n - 1
            entropy += _PART[n] - _PART[n - 1]
            score -= _PAIRS.get(text[i - WINDOW : i - WINDOW + 2], 0)
        n = counts.get(char, 0)
        counts[char] = n + 1
        entropy += _PART[n] - _PART[n + 1]
        if i:
            score += _PAIRS.get(text[i - 1 : i + 1], 0)
        if i >= WINDOW - 1:
            yield entropy, score


def greatest_entropy(text: str) -> float:
    """The highest entropy of any window of ``text``."""
    return max((entropy for entropy, _ in windows(text)), default=0.0)


def looks_random(text: str) -> bool:
    """Whether some window of a candidate string, UUIDs aside, is random enough for its alphabet."""
    return not any(allowed.fullmatch(text) for allowed in ALLOWED) and any(map(_part_looks_random, UUID.split(text)))


def _part_looks_random(text: str) -> bool:
    if HEX_DIGITS.issuperset(text):
        return bool(DIGIT.search(text)) and greatest_entropy(text) > HEX_BITS
    for start, (entropy, score) in enumerate(windows(text)):
        if score <= 0 and entropy > ONE_CASE_BITS:
            window = text[start : start + WINDOW]
            if entropy > BASE64_BITS or window.islower() or window.isupper():
                return True
    return False


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind, end)`` of one text in order; ``kind`` indexes ``KINDS``.

    Entropy is measured in what the patterns leave of a string: a key may follow its id
    without a space.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted((start, end) for start, _, end in found)
    at = 0
    for match in CANDIDATE.finditer(text):
        start, stop = match.span()
        while at < len(known) and known[at][1] <= start:
            at += 1
        for low, high in (*takewhile(lambda span: span[0] < stop, islice(known, at, None)), (stop, stop)):
            if low - start >= WINDOW and looks_random(text[start:low]):
                found.append((start, 3, low))
            start = max(start, high)
    return sorted(found)


def joined(spans: list[tuple[int, int, int]]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with every span replaced by ``[secret]``; overlapping spans by one."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of every whole text of ``documents`` (``doc_id, text``), one row per row.

    Counts per pattern, a SHA-256 over the pattern spans, and all spans including those
    found by entropy, in code points.  Null and empty texts hold none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            rows = []
            for text in texts_of(batch):
                spans = find_secrets(text)
                base = [span for span in spans if span[1] < 3]
                digest = hashlib.sha256(joined(base).encode()).hexdigest()
                rows.append((*(sum(s[1] == kind for s in base) for kind in range(3)), digest, joined(spans)))
            columns = list(zip(*rows, strict=True))
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *map(pa.array, columns, types)],
                names=[field.split()[0] for field in SCHEMA.split(", ")],
            )

    return id_and_text(documents).mapInArrow(scan, SCHEMA)


def mask_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with the secrets in ``text`` masked and ``n_chars`` brought up to date.

    All rows and columns stay; texts without a secret are unchanged and null stays null.
    """

    @F.pandas_udf("string")
    def mask(texts):
        return texts.map(lambda t: t if t is None else masked(t, find_secrets(t)))

    changed = documents.withColumn("text", mask("text"))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else changed

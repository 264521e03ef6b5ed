"""Personal data in texts: patterns, made consistent by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers
that are written by the book.  A mistyped card number or a phone number
without its country code escapes them.  The field labels every word with an @
and every longer number, with all its groups of digits, from its shape and its
neighbours.  Those of a document that are equal or end in the same digits share
a potential, however far apart they are, so one clear mention settles the
unclear ones.  All other words cannot be personal data of these kinds: they are
fixed as "other", which cuts the chain into short runs and makes whole
documents cheap.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import in_arrow, read_table

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)

# The local part is matched whole or not at all, so a long word is read once.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
# A run of digits is matched whole or not at all, too.
IP = re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]+)?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")
# What the field labels: words with an @, and numbers with all their groups of digits.
WORD = re.compile(r"[^\s@]++(?:@\S*)?|@\S*")
NUMBER = re.compile(r"[+(]{0,2}[0-9](?:[\x20().-]{0,2}[0-9])*+")
MIN_DIGITS = 7  # numbers with fewer can't be a card or a phone number

SHAPES = 13  # features of a token
MIN_SHARED_DIGITS = 7  # two numbers that end in as many equal digits are the same number
SKIP_STRENGTH = 2.0
SWEEPS = 10  # rounds of message passing


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every pattern match that passes its check, leftmost and without overlaps per kind."""
    spans = []
    if "@" in text:
        spans += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if "@" in m[0]]
    for m in IP.finditer(text) if text.count(".") > 2 else ():
        if m[0].count(".") == 3 and all(int(part[-400:]) <= 255 and not part[:-400].strip("0") for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0]) if m.end() - m.start() < 40 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def shape(token: str) -> np.ndarray:
    """What a token looks like, whatever its digits are."""
    bare = token.strip(".,;:!?\"'()[]{}<>|#$%&*")
    digits = NOT_DIGIT.sub("", bare)
    letters = sum(map(str.isalpha, bare))
    n = len(digits)
    return np.array(
        [
            1.0,
            "@" in bare,
            bare.count(".") == 3 and not letters,
            bare.startswith("+"),
            n < 7,
            7 <= n < 12,
            12 <= n < 15,
            15 <= n < 17,
            17 <= n < 20,
            n >= 20,
            letters > 0,
            n > 0 and n == len(bare),
            "-" in bare or "(" in token,
        ],
        float,
    )


@dataclass(frozen=True)
class SkipChainModel:
    unary: np.ndarray  # shape features x labels
    chain: np.ndarray  # labels of neighbouring tokens

    def label(self, tokens: list[str], touching: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Probability of each label for a document's tokens, by loopy message passing.

        ``touching[i]`` says that only white space lies between tokens i and
        i + 1; ``known`` holds labels that are certain, or -1.
        """
        scores = np.stack([shape(t) for t in tokens]) @ self.unary
        sure = np.nonzero(known >= 0)[0]
        scores[sure] = -30.0
        scores[sure, known[sure]] = 0.0
        neighbours = np.nonzero(touching)[0]
        skips = same_numbers(tokens)
        a = np.concatenate([neighbours, skips[:, 0]]).astype(int)
        b = np.concatenate([neighbours + 1, skips[:, 1]]).astype(int)
        if not len(a):
            return _normalized(scores)
        links = np.concatenate([np.repeat(self.chain[None], len(neighbours), 0), np.repeat(SAME_LABEL[None], len(skips), 0)])
        # Each edge carries one message per direction.
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        potentials = np.concatenate([links, links.transpose(0, 2, 1)])
        back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
        messages = np.zeros((len(source), len(KINDS) + 1))
        for _ in range(SWEEPS):
            belief = scores.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + potentials
            top = sent.max(1)
            new = top + np.log(np.exp(sent - top[:, None]).sum(1))
            messages = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))
        belief = scores.copy()
        np.add.at(belief, target, messages)
        return _normalized(belief)


SAME_LABEL = SKIP_STRENGTH * np.eye(len(KINDS) + 1)


def _normalized(scores: np.ndarray) -> np.ndarray:
    p = np.exp(scores - scores.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def same_numbers(tokens: list[str]) -> np.ndarray:
    """Pairs of tokens that name the same thing; each mention is tied to the one before it."""
    last: dict[str, int] = {}
    pairs = []
    for i, token in enumerate(tokens):
        digits = NOT_DIGIT.sub("", token)
        bare = token.strip(".,;:!?\"'()[]{}<>|#$%&*").lower()
        key = bare if "@" in bare or len(digits) < MIN_SHARED_DIGITS else digits[-MIN_SHARED_DIGITS:]
        if key in last:
            pairs.append((last[key], i))
        last[key] = i
    return np.array(pairs, int).reshape(-1, 2)


def candidates(text: str) -> list[tuple[int, int]]:
    """Places of the words and numbers that may be personal data, in order and without overlaps."""
    words = [m.span() for m in WORD.finditer(text) if "@" in m[0]] if "@" in text else []
    numbers = [m.span() for m in NUMBER.finditer(text) if m.end() - m.start() >= MIN_DIGITS]
    numbers = [(a, b) for a, b in numbers if len(NOT_DIGIT.sub("", text[a:b])) >= MIN_DIGITS or text.count(".", a, b) == 3]
    starts = [a for a, _ in words]
    free = [n for n in numbers if not any(words[i][1] > n[0] for i in (bisect_left(starts, n[1]) - 1,) if i >= 0)]
    return sorted(words + free)


def candidate_tokens(text: str, spans: list[tuple[int, int, int]]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Places of the candidates, and the kind of those that share a character with a pattern's span (else -1)."""
    places = candidates(text)
    known = np.full(len(places), -1)
    ends = [b for _, b in places]
    for start, kind, end in spans:
        i = bisect_right(ends, start)
        while i < len(places) and places[i][0] < end:
            known[i] = kind
            i += 1
    return places, known


def all_spans(text: str, model: SkipChainModel) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Pattern spans, and the same with the spans that the field adds."""
    base = pattern_spans(text)
    places, known = candidate_tokens(text, base)
    if not (known < 0).any():
        return base, base
    tokens = [text[a:b] for a, b in places]
    touching = np.array([text[a[1] : b[0]].isspace() for a, b in zip(places, places[1:], strict=False)], bool)
    p = model.label(tokens, touching, known)
    added = []
    for i in np.nonzero((known < 0) & (p.argmax(1) != OTHER) & (p.max(1) > 0.5))[0].tolist():
        start, end = places[i]
        start += len(tokens[i]) - len(tokens[i].lstrip(".,;:!?\"'()[]{}<>|#$%&*"))
        end -= len(tokens[i]) - len(tokens[i].rstrip(".,;:!?\"'()[]{}<>|#$%&*"))
        if start < end:
            added.append((start, int(p[i].argmax()), end))
    return base, sorted(base + added)


def fit(texts: list[str], steps: int = 300) -> SkipChainModel:
    """Learn the potentials from texts whose pattern matches serve as labels.

    Card numbers that fail their checksum look like those that pass, so the
    shape weights carry the label over to them.  Tokens outside all matches
    count as "other" unless their shape is that of a match.
    """
    shapes, labels, chain = [], [], np.ones((OTHER + 1, OTHER + 1))
    for text in texts:
        places, known = candidate_tokens(text, pattern_spans(text))
        own = np.where(known < 0, OTHER, known)
        shapes += [shape(text[a:b]) for a, b in places]
        labels += own.tolist()
        for i, (a, b) in enumerate(zip(places, places[1:], strict=False)):
            if text[a[1] : b[0]].isspace():
                chain[own[i], own[i + 1]] += 1
    unary = np.zeros((SHAPES, OTHER + 1))
    unary[0, OTHER] = 1.0  # without anything to learn from, tokens are "other"
    if shapes:
        kinds, index = np.unique(np.stack(shapes), axis=0, return_inverse=True)
        counts = np.zeros((len(kinds), OTHER + 1))
        np.add.at(counts, (index.ravel(), labels), 1)
        # A random number passes the card check once in ten times, so up to a dozen failing ones per match are its mistyped kin.
        counts[:, OTHER] = np.maximum(0, counts[:, OTHER] - 12 * counts[:, :OTHER].sum(1))
        total = counts.sum()
        for _ in range(steps):
            error = _normalized(kinds @ unary) * counts.sum(1, keepdims=True) - counts
            unary -= 5.0 * (kinds.T @ error / max(total, 1) + 1e-4 * unary)
    together = chain / chain.sum()
    apart = together.sum(1, keepdims=True) * together.sum(0, keepdims=True)
    return SkipChainModel(unary, 0.3 * np.clip(np.log(together / apart), -2, 2))


def train_personal_data_model(docs: DataFrame, max_texts: int = 2000, max_chars: int = 20_000) -> SkipChainModel:
    """Fit on at most about ``max_texts`` documents with digits, none longer than ``max_chars``."""
    usable = docs.where(F.length("text") <= max_chars).where(F.col("text").rlike("[0-9]{7}|@"))
    count = max(1, usable.count())
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6
    rows = usable.where(draw < max_texts / count).select("text").collect()
    return fit(sorted(row["text"] for row in rows))


def find_personal_data(docs: DataFrame, model: SkipChainModel) -> DataFrame:
    """One row per input row: doc_id, matches per kind, a digest of the pattern spans, and all spans.

    Spans are written as kind:start:end in code points, by start and then
    kind, joined by commas.  Null texts count as empty and have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        from hashlib import sha256

        def written(spans: list[tuple[int, int, int]]) -> str:
            return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

        for batch in batches:
            found = [all_spans(text or "", shared.value) for text in batch.column(1).to_pylist()]
            counts = defaultdict(list)
            for base, _ in found:
                for kind, name in enumerate(KINDS):
                    counts[f"n_{name}"].append(sum(span[1] == kind for span in base))
            yield {
                "doc_id": batch.column(0),
                **{f"n_{name}": counts[f"n_{name}"] for name in KINDS},
                "base_sha256": [sha256(written(base).encode()).hexdigest() for base, _ in found],
                "spans": [written(spans) for _, spans in found],
            }

    columns = ", ".join(f"n_{name} long" for name in KINDS)
    source = docs.select(F.col("doc_id").cast("long"), "text")
    return in_arrow(source, f"doc_id long, {columns}, base_sha256 string, spans string", rows)


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, data_dir, "documents")
    return find_personal_data(docs, train_personal_data_model(docs))

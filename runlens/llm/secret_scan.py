"""Secrets in texts: known forms, and random strings told from identifiers.

Passwords after their name, access keys and long hexadecimal strings are found
by pattern.  Other secrets have no form but look random.  Two Markov models of
characters, one of random strings and one of ordinary words and identifiers, give
each long string a log-likelihood ratio per character; above a threshold it is a
secret.  Both models are counted from labelled samples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.texts import SLICE_ROWS, map_texts, utf8

# Kinds of span in their order, with the pattern, the group that holds the secret and its least length.
FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
RANDOM = "random"
KINDS = [*(kind for kind, *_ in FORMS), RANDOM]
CANDIDATE = re.compile(r"(?<![\w+/=-])[A-Za-z0-9+/_=-]{20,}(?![\w+/=-])")
LEAST_DISTINCT = 8  # different characters of a random string; rules and padding have fewer
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Log-likelihood ratio per character from which a string counts as random.
THRESHOLD = 1.2
# Share of next characters that each model leaves to chance: ordinary strings have
# few pairs that no sample has, random ones many.
ORDINARY_CHANCE, RANDOM_CHANCE = 0.01, 0.5
CODES = np.full(256, -1)
CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def _known(text: str) -> list[tuple[int, int, int, str]]:
    """(start, number of the kind, end, secret) of the secrets with a known form, in order.

    Matches of a kind do not overlap; those that are too short are dropped after
    the search.
    """
    found = []
    for kind, (_, pattern, group, least) in enumerate(FORMS):
        found += [(m.start(), kind, m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


def _between(text: str, spans: list[tuple[int, int]]) -> list[str]:
    """What is left of a text around spans ordered by start."""
    parts, end = [], 0
    for start, stop in spans:
        if start >= end:
            parts.append(text[end:start])
        end = max(end, stop)
    return [*parts, text[end:]]


def pair_codes(text: str) -> np.ndarray:
    """Numbers of the pairs of neighbouring characters that are both in the alphabet."""
    codes = CODES[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    inside = (codes[:-1] >= 0) & (codes[1:] >= 0)
    return codes[:-1][inside] * len(ALPHABET) + codes[1:][inside]


@dataclass
class MarkovPair:
    """Log-likelihood ratio of each next character, random against ordinary."""

    ratio: np.ndarray

    def score(self, text: str) -> float:
        return float(self.ratio[pair_codes(text)].mean())


def label_samples(texts: DataFrame) -> DataFrame:
    """Counts of character pairs in labelled strings of all texts (binary ``text``).

    Secrets of a known form are the random samples.  All else is ordinary, but for
    long strings that may be secrets themselves.  Two rows per task: ``label`` (1: random) and ``counts`` of pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(ALPHABET) ** 2), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                words: tuple[list[str], list[str]] = ([], [])
                for text in batch.column(0).slice(start, SLICE_ROWS).to_pylist():
                    text = text.decode("utf-8", "replace")
                    known = _known(text)
                    rest = _between(text, [(a, b) for a, _, b, _ in known])
                    words[0].extend(part for text in rest for part in CANDIDATE.split(text))
                    words[1].extend(secret for *_, secret in known)
                for label in (0, 1):
                    counts[label] += np.bincount(pair_codes("\n".join(words[label])), minlength=counts.shape[1])
        yield pa.RecordBatch.from_pydict({"label": pa.array([0, 1], pa.int32()), "counts": [c.tolist() for c in counts]})

    return texts.mapInArrow(run, "label int, counts array<long>")


def train(samples: DataFrame) -> MarkovPair:
    """Both models from rows of ``label`` and ``counts`` as ``label_samples`` gives them."""
    size = len(ALPHABET)
    pairs = samples.select("label", F.posexplode("counts").alias("pair", "n")).groupBy("label", "pair").agg(F.sum("n").alias("n"))
    counts = np.zeros((2, size * size))
    for row in pairs.collect():  # one row per label and pair of characters
        counts[row["label"], row["pair"]] = row["n"]
    counts = counts.reshape(2, size, size)
    seen = counts / np.maximum(counts.sum(axis=2, keepdims=True), 1)
    chance = np.array([ORDINARY_CHANCE, RANDOM_CHANCE])[:, None, None]
    odds = np.log((1 - chance) * seen + chance / size)
    return MarkovPair((odds[1] - odds[0]).ravel())


def secrets_in(text: str, model: MarkovPair) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets in a text, ordered by start, then kind as in ``KINDS``."""
    known = _known(text)
    found = [(start, kind, end) for start, kind, end, _ in known]
    for m in CANDIDATE.finditer(text):
        if len(set(m[0])) >= LEAST_DISTINCT and model.score(m[0]) >= THRESHOLD:
            if not any(start < m.end() and m.start() < end for start, _, end, _ in known):
                found.append((m.start(), KINDS.index(RANDOM), m.end()))
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def train_on(docs: DataFrame, text_col: str = "text") -> MarkovPair:
    """Train on the samples that the texts themselves hold."""
    return train(label_samples(docs.select(utf8(text_col).alias("text"))))


def find_secrets(docs: DataFrame, model: MarkovPair | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets in every text.

    Returns, per row of ``docs``: ``doc_id`` and ``spans``, an array of (start,
    end, kind) in code points, the end exclusive, ordered by start and then kind
    as in ``KINDS``.  Only the id and text columns are read.  Without a
    ``model``, one is trained on the texts.

    A random string that overlaps a secret of a known form is not reported
    again.  A null text is an empty one and has no spans; null and repeated ids
    pass through.
    """
    model = model or train_on(docs, text_col)
    names = ("start", "end", "kind")

    def make():
        return lambda texts: {
            "spans": [[dict(zip(names, s, strict=True)) for s in secrets_in(t.decode("utf-8", "replace"), model)] for t in texts]
        }

    rows = docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"))
    return map_texts(rows, "spans array<struct<start int, end int, kind string>>", make)


def redact(docs: DataFrame, model: MarkovPair | None = None, mark: str = "[secret]", text_col: str = "text") -> DataFrame:
    """Replace every secret in the text column by ``mark``; all other columns stay.

    Secrets that overlap are replaced as one.  Null texts stay null.
    """
    model = model or train_on(docs, text_col)

    def clean(text: bytes | None) -> str | None:
        if text is None:
            return None
        text = text.decode("utf-8", "replace")
        return mark.join(_between(text, [(start, end) for start, end, _ in secrets_in(text, model)]))

    def make():
        return lambda texts: {text_col: [clean(t) for t in texts]}

    binary = docs.withColumn(text_col, F.col(text_col).cast("binary"))
    return map_texts(binary, f"`{text_col}` string", make, text_col).select(*docs.columns)

"""Language of texts by a convolutional network over their bytes.

A text is cut into windows of a fixed number of bytes.  Every byte has a small
vector; filters of several widths slide over these vectors, and the greatest value of
each filter in a window says whether its byte sequence occurs there.  A softmax over
these values gives the window's languages, and a text's are the mean over its windows,
weighted by their letters.

The network is trained in numpy on windows of a bounded number of texts per
language, and applied to all windows of all texts in batches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.texts import map_texts, utf8

WINDOW = 256  # bytes
WIDTHS = (3, 4, 5)
FILTERS = 16  # per width
VECTOR = 8  # numbers that stand for a byte
SPAN = max(WIDTHS)
BATCH = 64  # windows at a time

SAMPLE_WINDOWS = 4  # of each text in the sample
EPOCHS = 12
UNKNOWN = "und"

ASCII_LETTER = re.compile(rb"[a-z]")
# Bytes that belong to letters: a-z and whatever is not ASCII.
IS_LETTER = np.array([ord("a") <= b <= ord("z") or b >= 128 for b in range(256)])


def windows_of(texts: list[bytes]) -> np.ndarray:
    """Windows of lower-cased texts, one row each; what is left of the last one is 0."""
    padded = b"".join(t + bytes(-len(t) % WINDOW) for t in texts)
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)


@dataclass
class Network:
    """``vectors`` of bytes (that of byte 0 stays 0), ``filters`` with ``bias``, and ``dense`` weights to ``languages``."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    dense: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], rng: np.random.Generator) -> Network:
        count = FILTERS * len(WIDTHS)
        vectors = rng.normal(0, 0.5, (256, VECTOR))
        vectors[0] = 0
        filters = rng.normal(0, (2 / (SPAN * VECTOR)) ** 0.5, (SPAN * VECTOR, count)) * reach()
        dense = rng.normal(0, 0.1, (count + 1, len(languages)))
        return cls(languages, *(a.astype(np.float32) for a in (vectors, filters, np.zeros(count), dense)))

    def sequences(self, windows: np.ndarray) -> np.ndarray:
        """The byte vectors that filters see from each position of each window."""
        longer = np.pad(windows, ((0, 0), (0, SPAN - 1)))
        seen = np.lib.stride_tricks.sliding_window_view(self.vectors[longer], SPAN, axis=1)
        return seen.transpose(0, 1, 3, 2).reshape(-1, SPAN * VECTOR)

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Values of all filters at all positions."""
        return (self.sequences(windows) @ self.filters).reshape(len(windows), WINDOW, -1)

    def classify(self, greatest: np.ndarray) -> np.ndarray:
        """Probabilities of the languages from each filter's greatest value."""
        logits = np.maximum(greatest + self.bias, 0) @ self.dense[:-1] + self.dense[-1]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.classify(self.responses(windows[i : i + BATCH]).max(axis=1)) for i in range(0, len(windows), BATCH)]
        return np.concatenate(parts)


def reach() -> np.ndarray:
    """Which rows of the filters' weights belong to bytes within each one's width."""
    widths = np.repeat(WIDTHS, FILTERS)
    return np.repeat(np.arange(SPAN), VECTOR)[:, None] < widths


def train(windows: np.ndarray, answers: np.ndarray, languages: list[str], seed: int = 0) -> Network:
    """Fit a network by Adam so that windows get their language's index in ``answers``.

    Only the position with a filter's greatest value passes its gradient on.
    """
    rng = np.random.default_rng(seed)
    net = Network.untrained(languages, rng)
    weights = [net.vectors, net.filters, net.bias, net.dense]
    means = [np.zeros_like(w) for w in weights]
    squares = [np.zeros_like(w) for w in weights]
    each = np.bincount(answers, minlength=len(languages))
    share = (len(answers) / (np.maximum(each, 1) * np.count_nonzero(each))).astype(np.float32)  # all languages weigh the same
    steps = EPOCHS * -(-len(windows) // BATCH)
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), BATCH):
            rows = order[start : start + BATCH]
            batch = windows[rows]
            values = net.responses(batch)
            at = values.argmax(axis=1)
            greatest = np.take_along_axis(values, at[:, None], axis=1)[:, 0]
            error = net.classify(greatest)
            error[np.arange(len(rows)), answers[rows]] -= 1
            error *= share[answers[rows], None] / len(rows)

            active = np.maximum(greatest + net.bias, 0)
            d_dense = np.vstack([active.T @ error, error.sum(axis=0)])
            d_value = (error @ net.dense[:-1].T) * (active > 0)
            # The bytes under each filter at its best position: (windows, filters, span).
            best = np.pad(batch, ((0, 0), (0, SPAN - 1)))[np.arange(len(rows))[:, None, None], at[:, :, None] + np.arange(SPAN)]
            d_filters = np.einsum("wf,wfsv->svf", d_value, net.vectors[best]).reshape(net.filters.shape) * reach()
            d_seen = d_value[:, :, None] * net.filters.T
            d_vectors = np.zeros_like(net.vectors)
            np.add.at(d_vectors, best.ravel(), d_seen.reshape(-1, VECTOR))
            d_vectors[0] = 0

            step += 1
            rate = 0.01 * (1 - (step - 1) / steps)
            for w, mean, square, slope in zip(weights, means, squares, [d_vectors, d_filters, d_value.sum(axis=0), d_dense], strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def learn(rows: DataFrame, per_language: int) -> Network | None:
    """A network from ``rows`` of (``doc_id``, binary ``text``, ``lang``); None without any letters.

    About ``per_language`` texts of each language, chosen by a hash of their ids, give
    ``SAMPLE_WINDOWS`` windows each, spread over the text.
    """
    known = rows.filter("lang IS NOT NULL")
    shares = known.groupBy("lang").agg(F.least(F.lit(1.0), per_language / F.count(F.lit(1))).alias("share"))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    # Windows of a text begin at multiples of their length, in training as later.
    start = F.floor(F.octet_length("text") / WINDOW / SAMPLE_WINDOWS * F.col("part")) * WINDOW
    sample = (
        known.join(F.broadcast(shares), "lang")  # one row per language, as the network has one output each
        .filter(chosen)
        .select("lang", "text", F.explode(F.sequence(F.lit(0), F.lit(SAMPLE_WINDOWS - 1))).alias("part"))
        .select("lang", F.substring("text", (start + 1).cast("int"), F.lit(WINDOW)).alias("text"))
        .distinct()
        .collect()
    )
    found = sorted((row["lang"], bytes(row["text"]).lower()) for row in sample)
    found = [(lang, text) for lang, text in found if has_letter(text)]
    if not found:
        return None
    languages = sorted({lang for lang, _ in found})
    return train(windows_of([text for _, text in found]), np.array([languages.index(lang) for lang, _ in found]), languages)


def has_letter(text: bytes) -> bool:
    """Whether a lower-cased text has a letter of any script."""
    return bool(ASCII_LETTER.search(text)) or (not text.isascii() and any(map(str.isalpha, text.decode(errors="ignore"))))


def identify_languages(
    docs: DataFrame, held_out: Column, per_language: int = 1000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The likeliest language of every whole text, learnt from rows that are not ``held_out``.

    The network is fitted to about ``per_language`` texts of each language at most;
    predictions depend on texts alone.

    Returns, per row of ``docs``: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``,
    the mean probability of that language.  Only the id, text and language
    columns are read.

    * A text that is null or has no letter is ``und`` with score 0, as are all texts
      if no language is known.
    * Rows without language are not learnt from.  Null ids are not held out.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        utf8(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"),
    )
    net = learn(rows.filter("NOT held_out"), per_language)

    def make():
        def work(texts: list[bytes]) -> dict[str, list]:
            texts = [t.lower() for t in texts]
            at = [i for i, t in enumerate(texts) if net is not None and has_letter(t)]
            languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if at:
                windows = windows_of([texts[i] for i in at])
                weights = IS_LETTER[windows].sum(axis=1)
                ends = np.cumsum([-(-len(texts[i]) // WINDOW) for i in at])
                starts = np.r_[0, ends[:-1]]
                total = np.add.reduceat(net.predict(windows) * weights[:, None], starts)
                mean = total / np.add.reduceat(weights, starts)[:, None]
                for i, row in zip(at, mean, strict=True):
                    languages[i], scores[i] = net.languages[row.argmax()], float(min(row.max(), 1))
            return {"lang_pred": languages, "score": scores}

        return work

    return map_texts(rows.drop("lang"), "lang_pred string, score double", make)

"""Toxicity scores by weak supervision.

1. The labelled texts show which words and word beginnings are typical of toxic
   texts: the lexicon.
2. The lexicon is dealt to several voters, beside voters for patterns such as
   shouting.  A voter either fires on a text or does not.
3. A generative label model learns from the votes on all texts, labelled or not,
   how often each voter fires on toxic and on other texts.  Voters that fire
   together more often than that explains are correlated, and count for less.
4. A logistic regression learns the label model's posterior from the lexicon
   entries in a bounded sample of labelled texts.  It weighs every entry on its
   own, which the voters cannot, and gives the scores.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from runlens.llm.texts import SLICE_ROWS, WORKER_STATE, Scratch, WordHashes, cut_lineage, likely_in, map_texts, mix, utf8, words_of

SAMPLE_ROWS = 10_000  # labelled texts that the classifier is fitted to
LEXICON_SIZE = 5_000  # entries that the classifier has weights for
LEAST_RATIO = 10.0  # how many times more frequent an entry is in toxic texts
# Log-likelihood ratio of an entry against chance: about one of 300,000 unrelated entries exceeds it.
LEAST_EVIDENCE = 22.0
BEGINNINGS = (4, 5, 6, 7)  # letters of a word beginning
LEXICON_VOTERS = 8
SHOUTING = re.compile(r"\b[A-Z]{2,}\b\W{0,3}!!")
WORD_PATTERNS = (
    re.compile(r"(\w)\1{3}"),  # drawn-out words
    re.compile(r"\w[*#@$]{2,}\w?"),  # words with letters struck out
)
VOTERS = LEXICON_VOTERS + 1 + len(WORD_PATTERNS)
FLUSH = 300_000
ROUNDS = 50
THRESHOLD = 0.3
NOTHING_LEARNT = -10.0  # intercept that makes all scores near 0


def entries(text: str) -> set[str]:
    """Lower-case words of a text and their beginnings, which end in a hyphen."""
    words = {w.strip(".,;:!?\"'()") for w in text.lower().split()}
    words.discard("")
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in BEGINNINGS))


@F.pandas_udf(BinaryType())
def compress(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: zlib.compress(text, 1))


def one_of_copies(rows: DataFrame, labels: DataFrame, scratch: Scratch) -> DataFrame:
    """Labels without those of most near copies, whose every word would else look typical of their label.

    The least hash of a text's three-word sequences is the same for most copies
    and differs between unrelated texts.  ``rows``: ``doc_id``, binary ``text``;
    ``labels``: ``doc_id``, ``toxic``.
    """

    def least(texts: list[bytes]) -> dict[str, list]:
        found = []
        for text in texts:
            h = WORKER_STATE.get(WordHashes, WordHashes).of(words_of(text))
            found.append(int(mix(mix(h[:-2], h[1:-1]), h[2:]).min() >> np.uint64(1)) if len(h) > 2 else zlib.crc32(text))
        return {"copy_of": found}

    marked = map_texts(rows, "copy_of long", lambda: least).join(labels, "doc_id")
    originals = marked.groupBy("copy_of").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    return scratch.store("originals", labels.join(originals, "doc_id", "left_semi"))


def labelled_texts(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their label: ``text``, compressed for the way to it, and ``toxic``."""
    # Merged even if the labels are few, so that disk use grows evenly with the texts and does not jump.
    wanted = likely_in(rows, labels).select("doc_id", compress("text").alias("text"))
    return wanted.join(labels.hint("merge"), "doc_id").select("text", "toxic")


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> list[str]:
    """Up to ``size`` entries typical of toxic texts, the most telling first.

    ``sample``: compressed ``text`` and ``toxic`` (0 or 1).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())

        def rows() -> pa.RecordBatch:
            names = list(counts[0].keys() | counts[1].keys())
            return pa.RecordBatch.from_pydict(
                {"entry": names} | {c: pa.array([counts[i][n] for n in names], pa.int64()) for i, c in enumerate(("clean", "toxic"))}
            )

        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
                    counts[toxic].update(entries(zlib.decompress(text).decode("utf-8", "replace")))
                if len(counts[0]) + len(counts[1]) > FLUSH:
                    yield rows()
                    counts = (Counter(), Counter())
        if counts[0] or counts[1]:
            yield rows()

    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    n = (max(1, sizes.get(0, 0)), max(1, sizes.get(1, 0)))
    ratio = (F.col("toxic") / n[1]) / ((F.col("clean") + 0.5) / n[0])
    texts = F.col("toxic") + F.col("clean")
    evidence = 2 * sum(F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) * sum(n) / (texts * n[i]))).otherwise(0) for i, c in enumerate(("clean", "toxic")))
    found = (
        sample.mapInArrow(count, "entry string, clean long, toxic long")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((ratio >= LEAST_RATIO) & (evidence >= LEAST_EVIDENCE))
        .orderBy(evidence.desc(), "entry")
        .limit(size)
    )
    # Of a word and its beginnings only the most telling stays.
    kept: dict[str, None] = {}
    covered: set[str] = set()
    for entry in (row["entry"] for row in found.collect()):
        shorter = {entry[:n] + "-" for n in BEGINNINGS if n < len(entry.rstrip("-"))}
        if entry not in covered and not any(s in kept for s in shorter):
            kept[entry] = None
            covered |= shorter
    return list(kept)


class WordHits(dict):
    """Numbers of the lexicon entries in a word, then of the patterns that it matches; remembered for some words."""

    def __init__(self, lexicon: list[str]):
        super().__init__()
        self.number = {entry: i for i, entry in enumerate(lexicon)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > FLUSH:
            self.clear()
        found = [self.number[e] for e in entries(word) if e in self.number]
        found += [len(self.number) + i for i, pattern in enumerate(WORD_PATTERNS) if pattern.search(word)]
        value = self[word] = tuple(found)
        return value


def find_hits(rows: DataFrame, lexicon: list[str]) -> DataFrame:
    """Replace ``text`` by ``hits`` (numbers of its lexicon entries) and ``votes`` (a bit per voter)."""

    def make():
        known = WordHits(lexicon)
        voters = [1 << (zlib.crc32(entry.encode()) % LEXICON_VOTERS) for entry in lexicon]
        voters += [1 << (LEXICON_VOTERS + 1 + i) for i in range(len(WORD_PATTERNS))]

        def work(texts: list[bytes]) -> dict[str, list]:
            hits, votes = [], []
            for text in (t.decode("utf-8", "replace") for t in texts):
                found = sorted(set().union(*map(known.__getitem__, set(text.split()))))
                vote = (1 << LEXICON_VOTERS) if "!!" in text and SHOUTING.search(text) else 0
                for i in found:
                    vote |= voters[i]
                hits.append([i for i in found if i < len(lexicon)])
                votes.append(vote)
            return {"hits": hits, "votes": votes}

        return work

    return map_texts(rows, "hits array<int>, votes int", make)


@dataclass
class LabelModel:
    """How often each voter fires on other (0) and on toxic (1) texts, and how much it counts.

    A voter that does not fire abstains.  Only the silence of all lexicon voters
    speaks for a text: most toxic texts set off some of them, few set off all.
    """

    prior: float
    fires: np.ndarray  # 2 x voters
    silent: np.ndarray  # share of texts without lexicon votes, by class
    correlations: np.ndarray  # voters x voters, within the classes
    weights: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that texts with these votes (n x voters, 0 or 1) are toxic."""
        fired = votes @ (self.weights * np.log(self.fires[1] / self.fires[0]))
        silence = np.where(is_silent(votes), np.log(self.silent[1] / self.silent[0]), 0)
        return 1 / (1 + np.exp(-np.log(self.prior / (1 - self.prior)) - fired - silence))


def is_silent(votes: np.ndarray) -> np.ndarray:
    return ~votes[:, :LEXICON_VOTERS].any(axis=1)


def fit_label_model(votes: np.ndarray, counts: np.ndarray, labelled: np.ndarray, labels: np.ndarray) -> LabelModel:
    """Expectation maximisation over vote patterns and how many texts have them.

    ``labelled`` and ``labels``: sample texts with each pattern, and how many of
    them are toxic.  The sample counts as often as all other texts together, so
    that the two classes stay those of the labels.
    """
    n_voters = votes.shape[1]
    usual = labels.sum() / max(labelled.sum(), 1)
    toxic = (labels + usual) / (labelled + 1)
    sample = labelled * max(1.0, (counts.sum() - labelled.sum()) / max(labelled.sum(), 1))
    share = labels / np.maximum(labelled, 1)
    counts = np.maximum(counts - labelled, 0)
    for _ in range(ROUNDS):
        shares = np.stack([counts * (1 - toxic) + sample * (1 - share), counts * toxic + sample * share])
        sizes = shares.sum(axis=1, keepdims=True)
        fires = (shares @ votes + 0.5) / (sizes + 1)
        correlations = np.zeros((n_voters, n_voters))
        for y in (0, 1):
            rest = votes - fires[y]
            joint = (rest * shares[y][:, None]).T @ rest / max(sizes[y, 0], 1)
            spread = np.sqrt(fires[y] * (1 - fires[y]))
            correlations = np.maximum(correlations, joint / np.outer(spread, spread))
        np.fill_diagonal(correlations, 0)
        prior = float(np.clip((sizes[1, 0] + 0.5) / (sizes.sum() + 1), 1e-6, 0.5))
        silent = (shares @ is_silent(votes) + 0.5) / (sizes[:, 0] + 1)
        model = LabelModel(prior, fires, silent, correlations, 1 / (1 + np.clip(correlations, 0, 1).sum(axis=1)))
        toxic = model.posterior(votes)
    return model


def fit_classifier(hits: list[list[int]], counts: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last is the intercept."""
    x = np.zeros((len(hits), size + 1))
    x[:, -1] = 1
    for row, found in zip(x, hits, strict=True):
        row[found] = 1
    weights, speed = np.zeros(size + 1), np.zeros(size + 1)
    share = counts / max(counts.sum(), 1)
    ridge = np.full(size + 1, 1e-5)
    ridge[-1] = 0
    step = 4 / max((share @ (x**2)).max() * max((x.sum(axis=1)).max(), 1), 1e-9)
    for _ in range(500):
        ahead = weights + 0.95 * speed
        error = 1 / (1 + np.exp(-x @ ahead)) - labels
        speed = 0.95 * speed - step * ((share * error) @ x + ridge * ahead)
        weights = weights + speed
    return weights


def _bits(votes: list[int]) -> np.ndarray:
    return (np.array(votes, np.int64)[:, None] >> np.arange(VOTERS)) & 1


@dataclass
class Classifier:
    """Lexicon entries with their weights; the last weight is the intercept."""

    lexicon: list[str]
    weights: list[float]

    def score(self, hits: str) -> Column:
        """Probability of a text to be toxic, from its column of ``hits``."""
        weights = F.lit(self.weights)
        total = F.aggregate(hits, F.lit(self.weights[-1]), lambda total, i: total + F.get(weights, i))
        return 1 / (1 + F.exp(-total))


def train(rows: DataFrame, labels: DataFrame, sample_rows: int, lexicon_size: int) -> tuple[Classifier, DataFrame]:
    """Learn from ``rows`` (``doc_id``, binary ``text``) and ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    Returns the classifier and the hits and votes of all rows.
    """
    scratch = Scratch(rows.sparkSession)
    labels = scratch.store("labels", labels)
    share = min(1.0, sample_rows / max(1, labels.count()))
    known = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))  # of a bounded size
    lexicon = learn_lexicon(labelled_texts(rows, one_of_copies(rows, labels, scratch)), lexicon_size)
    found = cut_lineage(find_hits(rows, lexicon))
    patterns = found.groupBy("votes").count().collect()
    sample = (
        found.join(F.broadcast(known), "doc_id")
        .groupBy("hits", "votes")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"))
        .collect()
    )
    labelled, toxic = Counter(), Counter()
    for row in sample:
        labelled[row["votes"]] += row["n"]
        toxic[row["votes"]] += row["toxic"]
    weights = np.array([0.0] * len(lexicon) + [NOTHING_LEARNT])
    if lexicon:
        votes = [p["votes"] for p in patterns]
        counts = [[p["count"], labelled[p["votes"]], toxic[p["votes"]]] for p in patterns]
        model = fit_label_model(_bits(votes), *np.array(counts, float).T)
        posterior = model.posterior(_bits([row["votes"] for row in sample]))
        weights = fit_classifier([row["hits"] for row in sample], np.array([row["n"] for row in sample]), posterior, len(lexicon))
        # Entries that the sample lacks passed the same test as the others, so they weigh as usual.
        seen = np.isin(np.arange(len(weights) - 1), [i for row in sample for i in row["hits"]])
        if seen.any():
            weights[:-1][~seen] = np.median(weights[:-1][seen])
    return Classifier(lexicon, [float(w) for w in weights]), found


def _labels(labels: DataFrame, held_out: Callable[[Column], Column], id_col: str, label_col: str) -> DataFrame:
    fit = ~F.coalesce(held_out(F.col(id_col)), F.lit(False)) & F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)
    return labels.filter(fit).groupBy(F.col(id_col).alias("doc_id")).agg(F.max(F.col(label_col).cast("int")).alias("toxic"))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, held_out: Callable[[Column], Column],
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    sample_rows: int = SAMPLE_ROWS, lexicon_size: int = LEXICON_SIZE,
) -> DataFrame:
    """Toxicity of every text between 0 and 1, learnt from labels that are not ``held_out``.

    ``labels`` has ids and labels (1: toxic, 0: not); ``held_out`` makes a
    condition of the id column.  The words of all labelled texts are counted for the
    lexicon, of which the ``lexicon_size`` most telling entries are used.  The classifier
    is fitted to about ``sample_rows`` labelled texts at most, chosen by a hash of their
    ids; the label model counts the votes on all texts.  Scores depend on texts alone.

    Returns, per row of ``docs``: ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from a score of ``THRESHOLD``).  Only the id and text
    columns are read.

    A null or empty text gets the score of a text without lexicon entries.  Null
    ids have no label and are not held out.  Labels that are null or neither 0
    nor 1 are passed over; of repeated ones, 1 counts.  If the sample has nothing
    typical of toxic texts, all scores are near 0.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"))
    classifier, found = train(rows, _labels(labels, held_out, id_col, label_col), sample_rows, lexicon_size)
    score = classifier.score("hits")
    return found.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        score.alias("score"),
        (score >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    sample_rows: int = SAMPLE_ROWS, lexicon_size: int = LEXICON_SIZE,
) -> DataFrame:
    """Rows whose text is not predicted to be toxic, with all their columns.

    Learns and scores as ``score_toxicity`` does, from all labels.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"))
    classifier, _ = train(rows, _labels(labels, lambda _: F.lit(False), id_col, label_col), sample_rows, lexicon_size)
    whole = docs.select(F.struct("*").alias("row"), utf8(text_col).alias("text"))
    return find_hits(whole, classifier.lexicon).filter(classifier.score("hits") < THRESHOLD).select("row.*")

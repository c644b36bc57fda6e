"""Perplexity scores by an interpolated modified Kneser-Ney trigram model.

The model is counted by Spark over all training texts and stored as sorted
arrays of hashes with their counts, in files that workers map into memory: a
lookup is a binary search that reads only the pages it touches, and all workers
of a machine share them.

Counting.  Each task counts the triples u v w of neighbouring words in its texts
and deals them to shards by the middle word v.  So a shard has all that follows
its contexts u v and all that precedes its pairs v w.  Triples around a frequent
word go to two shards instead, by u v and by v w, which spreads them evenly.  The
counts of single words follow from the distinct pairs and are dealt by word in
turn.

Scoring.  Texts stay where they are read.  A triple u v w has the probability

    (c(u v w) - D(c(u v w))) / c(u v)  +  mass(u v) * p(w | v)

where p(w | v) is made likewise from the number of different words before v w,
and p(w) from that before w, interpolated with an equal share for every known
word and one unknown.  The first word of a text has only the start before it, so
there p(w | v) is the result, and occurrences count instead of different words.
The discounts D for counts of 1, 2 and more follow from the counts of counts.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.texts import SLICE_ROWS, WORD_HASHES, cut_lineage, map_texts, mix, utf8, words_of
from runlens.session import ensure_checkpoint_dir

END = np.uint64(1)  # ends every text and precedes its first word
BYTES_PER_SHARD = 16 << 20  # of text
LEAST_SHARDS = 48
TOKENS_AT_ONCE = 2_500_000
SCORED_AT_ONCE = 3 << 20  # bytes of text; every look-up visits all shards, and their number grows with the corpus
WORD_BITS = np.uint64((1 << 48) - 1)  # of a word's hash; few enough to send, and of 100 million words only some 20 pairs agree
SAMPLE_BYTES = 4 << 20  # of text, to find the frequent words
BUCKET_BITS = 13
ADDED = 0.1  # count added to every word in the baseline score
WORD_COUNTS = ["count", "befores", "follows", "once", "twice", "more"]
# What a dealt triple counts for: its context and its pair, or one of them.
BOTH, CONTEXT, PAIR = 0, 1, 2


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of some texts, and where each text starts."""
    hashed = [WORD_HASHES.of(words_of(t)) for t in texts]
    starts = np.cumsum([0] + [len(h) + 1 for h in hashed[:-1]])
    return np.concatenate([part for h in hashed for part in (h & WORD_BITS, [END])]).astype(np.uint64), starts


def _previous(tokens: np.ndarray, end: int = END) -> tuple[np.ndarray, np.ndarray]:
    """The second last and the last token before each; both are the end at the start of a text."""
    last = np.concatenate([[end], tokens[:-1]]).astype(tokens.dtype)
    second = np.concatenate([[end], last[:-1]]).astype(tokens.dtype)
    return np.where(last == end, last, second), last


def _shards_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards are ranges of hashes, so that sorted shards are sorted as a whole."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _spread(words: np.ndarray) -> np.ndarray:
    return mix(words, words)


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.add.reduceat(v[order], first) if len(keys) else v for v in values)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the keys, and where each distinct one starts in it."""
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def _array(blobs, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), kind)


def _squeeze(rows: list[np.ndarray]) -> bytes:
    """Compress arrays of equal length and small numbers, byte by byte of the numbers."""
    planes = np.stack([(r >> r.dtype.type(8 * i)).astype(np.uint8) for r in rows for i in range(4)])
    return len(rows[0]).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unsqueeze(blob: bytes, rows: int) -> np.ndarray:
    n = int.from_bytes(blob[:8], "little")
    planes = np.frombuffer(pa.decompress(blob[8:], rows * n * 4, "zstd"), np.uint8).reshape(rows, 4, n)
    out = planes[:, 0].astype(np.uint32)
    for i in range(1, 4):
        out |= planes[:, i].astype(np.uint32) << np.uint32(8 * i)
    return out


def _squeeze_words(words: np.ndarray) -> bytes:
    """Compress sorted hashes as their differences."""
    steps = np.diff(words, prepend=np.uint64(0))
    return _squeeze([steps, steps >> np.uint64(32)])


def _unsqueeze_words(blob: bytes) -> np.ndarray:
    low, high = _unsqueeze(blob, 2).astype(np.uint64)
    return np.cumsum(low | (high << np.uint64(32)), dtype=np.uint64)


def frequent_words(texts: DataFrame, size: int, shards: int) -> np.ndarray:
    """Hashes of words that alone would fill half a shard, and the end, in order.

    They only decide where triples go, so a sample of the texts will do.
    """
    part = F.substring(F.col(texts.columns[0]), 1, 10_000)
    sample = texts.sample(min(1.0, SAMPLE_BYTES / max(size, 1))).select(part).collect()
    tokens = _tokens([bytes(row[0]) for row in sample])[0] if sample else np.zeros(0, np.uint64)
    words, counts = np.unique(tokens, return_counts=True)
    return np.union1d(words[counts * 2 * shards > len(tokens)], np.array([END]))


def _among(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Which words are among the frequent ones, which are in order and never none."""
    return frequent[np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)] == words


def _places(middle: np.ndarray, pairs: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Hashes that deal triples by their middle word, or by a pair where it is frequent."""
    return np.where(_among(middle, frequent), pairs, _spread(middle))


def count_triples(texts: DataFrame, shards: int, frequent: np.ndarray) -> DataFrame:
    """Triples of neighbouring tokens with their counts, compressed.

    A row has the triples of one shard from some texts: ``words`` are the hashes
    of its words in order, ``triples`` has the numbers of three words, the count and what
    it counts for.
    """

    def pack(tokens: np.ndarray) -> pa.RecordBatch:
        order, first = _distinct(tokens)
        words, numbers = tokens[order[first]], np.empty(len(tokens), np.int32)
        numbers[order] = np.repeat(np.arange(len(first), dtype=np.int32), np.diff(first, append=len(order)))
        u, v = _previous(tokens)
        order, first = _distinct(mix(mix(u, v), tokens))
        at, counts = order[first], np.diff(first, append=len(order))
        del order, first  # the arrays are large
        u, v, w = u[at], v[at], tokens[at]
        triple = np.stack([x[at] for x in (*_previous(numbers, np.searchsorted(words, END)), numbers)])
        del numbers
        split = _among(v, frequent)
        contexts, pairs = np.flatnonzero(split & (v != END)), np.flatnonzero(split)
        whole = np.flatnonzero(~split)
        at = np.concatenate([whole, contexts, pairs])
        places = np.concatenate([_spread(v[whole]), mix(u[contexts], v[contexts]), mix(v[pairs], w[pairs])])
        uses = np.repeat([BOTH, CONTEXT, PAIR], [len(whole), len(contexts), len(pairs)])
        order = np.argsort(places)
        cuts = np.searchsorted(_shards_of(places[order], shards), np.arange(1, shards))
        rows = []
        for shard, part in enumerate(np.split(order, cuts)):
            if len(part):
                of_shard = triple[:, at[part]]
                used = np.zeros(len(words), bool)
                used[of_shard] = True
                number = np.cumsum(used) - 1
                rows.append({"shard": shard, "words": _squeeze_words(words[used]), "triples": _squeeze([*number[of_shard], counts[at[part]], uses[part]])})
        return pa.RecordBatch.from_pylist(rows, kind)

    kind = pa.schema([("shard", pa.int32()), ("words", pa.binary()), ("triples", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                tokens.append(_tokens(batch.column(0).slice(start, SLICE_ROWS).to_pylist())[0])
                size += len(tokens[-1])
                if size >= TOKENS_AT_ONCE:
                    yield pack(np.concatenate(tokens))
                    tokens, size = [], 0
        if tokens:
            yield pack(np.concatenate(tokens))

    return texts.mapInArrow(run, "shard int, words binary, triples binary")


@dataclass
class Shard:
    """A file of arrays, one after another: (kind, length) of each."""

    name: str
    arrays: list[tuple[str, int]]


def _store(folder: str, arrays: list[np.ndarray]) -> str:
    """Write arrays to a new file; returns the file's name and layout as text."""
    fs, path = pa.fs.FileSystem.from_uri(folder)
    fs.create_dir(path, recursive=True)
    name = uuid.uuid4().hex
    with fs.open_output_stream(f"{path}/{name}", compression=None) as out:
        for a in arrays:
            out.write(np.ascontiguousarray(a).tobytes())
    return " ".join([name, *(f"{a.dtype.str}:{len(a)}" for a in arrays)])


def _map(folder: str, stored: str) -> list[np.ndarray]:
    """The arrays of a stored file, mapped into memory.

    Where the shared folder is no file system of the machine, the file is first
    copied to one without a name, which goes when the worker ends.
    """
    name, *layout = stored.split()
    fs, path = pa.fs.FileSystem.from_uri(folder)
    file = f"{path}/{name}"
    if not isinstance(fs, pa.fs.LocalFileSystem):
        remote, file = fs.open_input_stream(file), tempfile.TemporaryFile()
        shutil.copyfileobj(remote, file)
    arrays, offset = [], 0
    for kind, length in (x.split(":") for x in layout):
        n = int(length)
        arrays.append(np.memmap(file, kind, "r", offset, (n,)).view(np.ndarray) if n else np.zeros(0, kind))
        offset += n * np.dtype(kind).itemsize
    return arrays


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def _table(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Arrays to find sorted hashes by: where each bucket starts, and 32 more bits of every hash."""
    starts = np.searchsorted(keys >> np.uint64(64 - BUCKET_BITS), np.arange((1 << BUCKET_BITS) + 1, dtype=np.uint64))
    return [starts.astype("<u4"), _rest(keys), *(v.astype("<u4") for v in values)]


def _rest(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32 - BUCKET_BITS)).astype("<u4")


def store_triples(triples: DataFrame, folder: str, shards: int) -> DataFrame:
    """Add up the triples of each shard and store them with their contexts and pairs.

    Most triples and contexts occur once, so those are lists of hashes without
    counts.  A pair with one word before it is stored only at the end of a text;
    elsewhere it is known as a context.  Returns rows with ``stored`` and
    ``sizes`` (triples, then pairs, with counts of one to four) for these shards,
    and rows of counts by word, to be added up by word shard.
    """

    def add_up(pdf: pd.DataFrame) -> pd.DataFrame:
        shard = int(pdf["shard"].iloc[0])
        parts = []
        for words, blob in zip(pdf["words"], pdf["triples"], strict=True):
            *numbers, counts, uses = _unsqueeze(blob, 5)
            words = _unsqueeze_words(words)
            parts.append((*(words[n] for n in numbers), counts, uses.astype(np.uint8)))
        del pdf
        u, v, w, counts, uses = (np.concatenate(x) for x in zip(*parts, strict=True))
        parts.clear()  # the arrays are large
        keys = mix(mix(u, v), w)
        keys[uses == PAIR] ^= END  # apart from the same triple as a context's
        order, first = _distinct(keys)
        counts = np.add.reduceat(counts[order].astype(np.int64), first)
        order = order[first]
        keys = keys[order]
        u, v, w, uses = u[order], v[order], w[order], uses[order]

        own = uses != PAIR
        tables, n = [], counts[own]
        once = n == 1
        tables += _table(keys[own][once]) + _table(keys[own][~once], n[~once])
        sizes = _counts_of_counts(n)
        contexts, total, *classes = _sums(mix(u[own], v[own]), n, *(x.astype(np.int64) for x in (once, n == 2, n > 2)))
        once = total == 1
        tables += _table(contexts[once]) + _table(contexts[~once], total[~once], *(c[~once] for c in classes))
        del keys, u, contexts, classes, total

        own = uses != CONTEXT
        v, w, n = v[own], w[own], counts[own]
        hashes = mix(v, w)
        order, first = _distinct(hashes)
        v, w, hashes = (x[order[first]] for x in (v, w, hashes))
        n = np.add.reduceat(n[order], first) if len(first) else n
        befores = np.where(v == END, n, np.diff(first, append=len(order)))
        listed = (befores > 1) | (w == END)
        name = _store(folder, tables + _table(hashes[listed], befores[listed]))
        sizes += _counts_of_counts(befores)

        none = np.zeros(len(v), np.int64)
        of_last, of_first = [n, none + 1, none, none, none, none], [none, none, befores, befores == 1, befores == 2, befores > 2]
        by_word = _sums(np.concatenate([w, v]), *(np.concatenate(x) for x in zip(of_last, of_first, strict=True)))
        order = np.argsort(_spread(by_word[0]))
        by_word = [x[order] for x in by_word]
        cuts = np.searchsorted(_shards_of(_spread(by_word[0]), shards), np.arange(1, shards))
        rows = [{"shard": -1, "stored": f"{shard} {name}", "sizes": sizes}]
        for to, (words, *values) in enumerate(zip(*(np.split(x, cuts) for x in by_word), strict=True)):
            if len(words):
                rows.append({"shard": to, "words": words.tobytes(), "counts": _squeeze(values)})
        columns = ["shard", "stored", "sizes", "words", "counts"]
        return pd.DataFrame([dict.fromkeys(columns) | row for row in rows], dtype=object).astype({"shard": int})

    return triples.groupBy("shard").applyInPandas(add_up, "shard int, stored string, sizes array<long>, words binary, counts binary")


def store_words(words: DataFrame, folder: str) -> DataFrame:
    """Add up the counts of each word and store them by shard.

    Returns ``shard``, ``stored`` and ``sizes`` of every file, those of the triples
    (shard -1) too, so that one job makes both kinds.
    """

    def add_up(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf["shard"].iloc[0] < 0:
            return pdf[["shard", "stored", "sizes"]]
        values = np.concatenate([_unsqueeze(blob, len(WORD_COUNTS)) for blob in pdf["counts"]], axis=1).astype(np.int64)
        keys, *counts = _sums(_spread(_array(pdf["words"], "<u8")), *values)
        name = _store(folder, _table(keys, *counts))
        sizes = [*_counts_of_counts(counts[1]), int(counts[0].sum()), len(keys), int(counts[1].sum())]
        shard = int(pdf["shard"].iloc[0])
        return pd.DataFrame({"shard": [shard], "stored": [f"{shard} {name}"], "sizes": [sizes]})

    return words.groupBy("shard").applyInPandas(add_up, "shard int, stored string, sizes array<long>")


def discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What to take from counts of 0, 1, 2 and more, from the counts of counts.

    Where a small corpus lacks a count, the discount of absolute discounting
    (or 0.5) stands in; each stays between 0 and its count.
    """
    y = ones / (ones + 2 * twos) if ones and twos else 0.5
    found = [
        1 - 2 * y * twos / ones if ones else y,
        2 - 3 * y * threes / twos if twos else y,
        3 - 4 * y * fours / threes if threes else y,
    ]
    return np.array([0.0, *(float(np.clip(d, 0.01, most)) for d, most in zip(found, (0.99, 1.99, 2.99), strict=True))])


@dataclass(frozen=True)
class Model:
    """Where the arrays lie, and the totals of the training texts."""

    folder: str
    shards: int
    frequent: tuple[int, ...]
    triples: tuple[str, ...]
    words: tuple[str, ...]
    triple_sizes: tuple[int, ...]
    word_sizes: tuple[int, ...]

    @property
    def tokens(self) -> int:
        return self.word_sizes[4]


def train(texts: DataFrame, folder: str) -> Model:
    """Count a model over a binary column of texts and store it in a new folder."""
    size = texts.agg(F.sum(F.octet_length(F.col(texts.columns[0])))).first()[0] or 0
    shards = max(LEAST_SHARDS, -(-size // BYTES_PER_SHARD))
    frequent = frequent_words(texts, size, shards)
    files = store_words(store_triples(count_triples(texts, shards, frequent), folder, shards), folder).collect()
    triples, words = [f for f in files if f["shard"] < 0], [f for f in files if f["shard"] >= 0]

    def total(rows: list, n: int) -> tuple[int, ...]:
        return tuple(sum(row["sizes"][i] for row in rows) for i in range(n))

    def names(rows: list) -> tuple[str, ...]:
        by_shard = dict(row["stored"].split(" ", 1) for row in rows)
        return tuple(by_shard.get(str(i), "") for i in range(shards))

    return Model(folder, shards, tuple(frequent.tolist()), names(triples), names(words), total(triples, 8), total(words, 7))


def _interpolate(counts: np.ndarray, cuts: np.ndarray, context: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discounted shares of a context's total, and the rest of it by the lower order.

    ``context`` has the total and how many counts in it are 1, 2 and more; where
    the total is 0, the lower order is the result.
    """
    mass = (cuts[1:, None] * context[1:]).sum(axis=0)
    return np.where(context[0] > 0, (counts - cuts[np.minimum(counts, 3)] + mass * lower) / np.maximum(context[0], 1), lower)


class Mapped:
    """A model's arrays in a worker, mapped when first needed."""

    def __init__(self, model: Model):
        self.model = model
        self.open: dict[str, list[np.ndarray]] = {}
        self.frequent = np.array(model.frequent, np.uint64)
        self.triple_discounts = discounts(*model.triple_sizes[:4])
        self.pair_discounts = discounts(*model.triple_sizes[4:])
        self.word_discounts = discounts(*model.word_sizes[:4])

    def look_up(
        self, names: tuple[str, ...], places: np.ndarray, hashes: np.ndarray,
        of: Callable[[list[np.ndarray], np.ndarray], np.ndarray], width: int,
    ) -> np.ndarray:
        """Values of hashes, found shard by shard; 0 where they do not occur."""
        order, first = _distinct(hashes)
        at, back = order[first], np.empty(len(order), np.int64)
        back[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(order)))
        unique = hashes[at]
        values = np.zeros((width, len(unique)), np.int64)
        shards = _shards_of(places[at], self.model.shards)
        order = np.argsort(shards, kind="stable")
        cuts = np.searchsorted(shards[order], np.arange(self.model.shards + 1))
        for shard in np.flatnonzero(np.diff(cuts)):
            if name := names[shard]:
                if name not in self.open:
                    self.open[name] = _map(self.model.folder, name)
                part = order[cuts[shard] : cuts[shard + 1]]
                values[:, part] = of(self.open[name], unique[part])
        return values[:, back]

    def triple_counts(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        context = mix(u, v)
        return self.look_up(
            self.model.triples, _places(v, context, self.frequent), mix(context, w),
            lambda a, h: _find(a[:2], h) + _find(a[2:5], h), 1,
        )[0]

    def contexts(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Occurrences of pairs as contexts, and how many words follow them once, twice and more often."""
        context = mix(u, v)

        def of(arrays: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
            return _find(arrays[5:7], hashes) * np.array([[1], [1], [0], [0]]) + _find(arrays[7:13], hashes)

        return self.look_up(self.model.triples, _places(v, context, self.frequent), context, of, 4)

    def pair_counts(self, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Different words before pairs, where that is stored."""
        pair = mix(v, w)
        return self.look_up(self.model.triples, _places(v, pair, self.frequent), pair, lambda a, h: _find(a[13:], h), 1)[0]

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        """Rows as in WORD_COUNTS."""
        return self.look_up(self.model.words, _spread(words), _spread(words), _find, len(WORD_COUNTS))

    def scores(self, texts: list[bytes]) -> dict[str, list]:
        """log10 probabilities of some texts, and of the baseline by single words."""
        tokens, starts = _tokens(texts)
        second, last = _previous(tokens)
        *_, n, distinct, pairs = self.model.word_sizes
        counts = self.word_counts(tokens)
        word = counts[1] - self.word_discounts[np.minimum(counts[1], 3)]
        left = (self.word_discounts[1:] * [*self._classes()]).sum()
        p = (word + left / (distinct + 1)) / pairs if pairs else np.full(len(tokens), 1 / (distinct + 1))
        # The last token of all is an end, as is the one before the first.
        after = self.contexts(last, tokens)
        befores = np.maximum(self.pair_counts(last, tokens), after[0] > 0)
        p = _interpolate(befores, self.pair_discounts, np.roll(counts[2:], 1, axis=1), p)
        p = _interpolate(self.triple_counts(second, last, tokens), self.triple_discounts, np.roll(after, 1, axis=1), p)
        base = np.log10((counts[0] + ADDED) / (n + ADDED * (distinct + 1)))
        return {
            "n_tokens": np.diff([*starts, len(tokens)]),
            "n_known": np.add.reduceat((counts[0] > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(np.log10(p), starts),
        }

    def _classes(self) -> tuple[int, int, int]:
        """Words with one, two and more different words before them."""
        once, twice, *_, distinct, _ = self.model.word_sizes
        return once, twice, distinct - once - twice


def _find(table: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Values of hashes in a table, else 0; a table without values has 1 for each of its hashes."""
    starts, rests, *values = table
    out = np.zeros((max(len(values), 1), len(hashes)), np.int64)
    if len(rests):
        bucket, rest = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), _rest(hashes)
        low, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
        high = end
        for _ in range(int((high - low).max()).bit_length()):
            middle = (low + high) >> 1
            right = (low < high) & (rests[np.minimum(middle, len(rests) - 1)] < rest)
            low, high = np.where(right, middle + 1, low), np.where(right, high, middle)
        hit = (low < end) & (rests[np.minimum(low, len(rests) - 1)] == rest)
        for row, v in zip(out, values or [None], strict=True):
            row[hit] = 1 if v is None else v[low[hit]]
    return out


@lru_cache(maxsize=2)
def mapped(model: Model) -> Mapped:
    return Mapped(model)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of the texts that are not ``held_out``.

    Tokens are words (runs without ASCII white space, A-Z in lower case) and one
    end per text.  Returns, per row of ``docs``: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (log10 probability by counts of single tokens plus 0.1),
    ``score`` (by the model) and ``perplexity`` (per token).  Only the id and
    text columns and those of ``held_out`` are read.

    A null or empty text is just its end.  Where ``held_out`` is null, as for a
    null id, the text is used for training.  Repeated rows count each time.
    Without training texts every token is unknown and has probability 1.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), utf8(text_col).alias("text"))
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/language-model-{uuid.uuid4().hex}"
    model = train(rows.filter(~F.col("held_out")).select("text"), folder)
    schema = "n_tokens long, n_known long, base_score double, score double"
    scored = cut_lineage(map_texts(rows, schema, lambda: mapped(model).scores, bytes_at_once=SCORED_AT_ONCE))
    fs, path = pa.fs.FileSystem.from_uri(folder)
    if fs.get_file_info(path).type == pa.fs.FileType.Directory:
        fs.delete_dir(path)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )

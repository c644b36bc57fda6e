"""Byte-pair encoding and decoding of texts, long unbroken ones by tree concatenation.

Merges never cross words, so most texts are encoded word by word with the
tokenizer's library, and every worker remembers the tokens of a bounded number
of words.  A word of many hundred or thousand characters (text without spaces, encoded data) is cut in half, again
and again; the halves are encoded on their own, in parallel tasks for very long
texts, and joined two by two.  Only the tokens next to a cut can differ from
those of the whole.  A join therefore encodes a window around the cut anew and
widens it until its first and last tokens are those that the two sides already
have: byte-pair tokens are right wherever every two neighbours are.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.bpe import GONE, MergeTable, merge, merge_table
from runlens.llm.texts import map_texts, utf8

LEAF = 256  # symbols encoded at once
WINDOW = 4  # tokens on each side of a cut in the first window
LONG_BYTES = 1 << 18  # texts from this size on are spread over tasks
PIECE_CHARS = 1 << 15
# Letters below U+0250 that have one lower-case letter, and ASCII signs after them.
LETTERS_AND_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-/:-@\[-`{-~]*)")

WHOLE, OPEN, LAST = 0, 1, 2  # kinds of piece: whole words; part of a word; its last part


class Encoder:
    """Token ids of texts by one tokenizer file with word ends."""

    LIMIT = 300_000

    def __init__(self, table: MergeTable):
        self.table = table
        self.names = {i: name for name, i in (table.vocab | table.special).items()}
        self.written = {str(i): name for i, name in self.names.items()}
        self.words: dict[str, str] = {}
        self.parts: dict[str, str] = {}
        # In such words letters and signs never merge, and case makes no difference.
        self.splits = all(self.library(["Wörd.,", "AB'"])[i] == " ".join(self.library(p)) for i, p in enumerate((["wörd", ".,"], ["ab", "'"])))
        self.bases: dict[int, list[int]] = {}

    def base(self, token: int) -> list[int]:
        """The initial symbols that a token consists of."""
        if token not in self.bases:
            name, end = self.names[token], self.table.end_of_word
            ends = bool(end) and name.endswith(end)
            self.bases[token] = self.table.symbols(name[: len(name) - len(end)] if ends else name, ends)
        return self.bases[token]

    def encode(self, symbols: list[int]) -> list[int]:
        """Tokens of one word, or of a part of one, from its initial symbols."""
        if len(symbols) <= LEAF:
            merge(symbols, self.table.pairs)
            return [s for s in symbols if s != GONE]
        half = len(symbols) // 2
        return self.join(self.encode(symbols[:half]), self.encode(symbols[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of two neighbouring parts of a word together."""
        size = WINDOW
        while left and right:
            a, b = left[-size:], right[:size]
            window = [s for token in a + b for s in self.base(token)]
            merge(window, self.table.pairs)
            new = [s for s in window if s != GONE]
            if (size >= len(left) or new[0] == a[0]) and (size >= len(right) or new[-1] == b[-1]):
                return left[: -len(a)] + new + right[len(b) :]
            size *= 2
        return left + right

    def word(self, text: str) -> str:
        """Ids, joined by spaces, of a string that may have long words."""
        ids: list[int] = []
        for part, special in self.table.parts(text):
            if special:
                ids.append(self.table.special[part])
            else:
                for piece in self.table.pieces(part):
                    ids += self.encode(self.table.symbols(piece))
        return " ".join(map(str, ids))

    def library(self, words: list[str]) -> list[str]:
        """Ids of short words, joined by spaces, by the tokenizer's library."""
        return [" ".join(map(str, e.ids)) for e in self.table.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def short(self, words: list[str]) -> list[str]:
        """Ids of short words.  Their letters and the signs after them are remembered apart, as most of them recur."""
        if not self.splits:
            return self.library(words)
        found = map(LETTERS_AND_SIGNS.fullmatch, words)
        cut = [(m[1].lower(), m[2]) if m else (w, "") for w, m in zip(words, found, strict=True)]
        if len(self.parts) >= self.LIMIT:
            self.parts.clear()
        known = self.parts
        new = list({part for parts in cut for part in parts if part not in known})
        known.update(zip(new, self.library(new), strict=True))
        return [f"{known[letters]} {known[signs]}" if signs else known[letters] for letters, signs in cut]

    def texts(self, texts: list[str]) -> list[str]:
        """Ids of each text, joined by spaces.  Spaces and line ends only part words."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.words) >= self.LIMIT:
            self.words.clear()
        known = self.words
        new = list({w for words in split for w in words if w not in known})
        short = [w for w in new if len(w) <= LEAF]
        known.update(zip(short, self.short(short), strict=True))
        long = {w: self.word(w) for w in new if len(w) > LEAF}
        known.update(long)
        found = [" ".join(filter(None, map(known.__getitem__, words))) for words in split]
        for w in long:  # they hardly recur and take much room
            del known[w]
        return found

    def decode(self, ids: str) -> str:
        """The text of ids, as the tokenizer file's decoder gives it."""
        decoder = self.table.tokenizer.decoder
        tokens = map(self.written.__getitem__, ids.split())
        return " ".join(tokens) if decoder is None else decoder.decode(list(tokens))

    def cut(self, text: str) -> list[tuple[int, str]]:
        """Pieces of a long text to encode apart, in order: (kind, piece).

        Whole words stay raw text.  Parts of a word longer than a piece are in
        the vocabulary's characters.
        """
        pieces: list[tuple[int, str]] = []
        words: list[str] = []
        size = 0
        for word in text.replace("\n", " ").split(" "):
            if len(word) <= PIECE_CHARS:
                words.append(word)
                size += len(word) + 1
            if words and (size >= PIECE_CHARS or len(word) > PIECE_CHARS):
                pieces.append((WHOLE, " ".join(words)))
                words, size = [], 0
            if len(word) > PIECE_CHARS:
                pieces += self._cut_word(word)
        return [*pieces, (WHOLE, " ".join(words))]

    def _cut_word(self, word: str) -> list[tuple[int, str]]:
        found = []
        for part, special in self.table.parts(word):
            if special:
                found.append((WHOLE, part))
                continue
            for piece in self.table.pieces(part):
                starts = range(0, len(piece), PIECE_CHARS)
                found += [(LAST if i == starts[-1] else OPEN, piece[i : i + PIECE_CHARS]) for i in starts]
        return found

    def piece(self, kind: int, piece: str) -> str:
        if kind == WHOLE:
            return self.texts([piece])[0]
        return " ".join(map(str, self.encode(self.table.symbols(piece, kind == LAST))))

    def concatenate(self, kinds: list[int], encoded: list[str]) -> str:
        """Ids of a text from those of its pieces, in order."""
        out: list[str] = []
        word: list[list[int]] = []
        for kind, ids in zip(kinds, encoded, strict=True):
            if kind == WHOLE:
                out.append(ids)
                continue
            word.append(list(map(int, ids.split())))
            if kind == LAST:
                while len(word) > 1:
                    word = [self.join(*word[i : i + 2]) if i + 1 < len(word) else word[i] for i in range(0, len(word), 2)]
                out.append(" ".join(map(str, word[0])))
                word = []
        return " ".join(filter(None, out))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks keep all cores busy
    return Encoder(merge_table(path))


def encode(
    docs: DataFrame, tokenizer: str, decoded: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every text, as the tokenizer file at path ``tokenizer`` gives them.

    Returns ``doc_id`` and ``ids`` (decimal, joined by single spaces; empty for
    a text without tokens), one row per row of ``docs``; with ``decoded`` also
    the text that the ids decode to.  Only the id and text columns are read.  A
    null text is an empty one.  Special tokens written in a text get their ids;
    none are added.  Null and repeated ids pass through.

    The file must be a byte-pair tokenizer that drops white space, readable at
    that path on every machine.  The pieces of a text of ``LONG_BYTES`` or more
    are encoded by different tasks; its ids come together in one.
    """
    schema = "ids string, decoded string" if decoded else "ids string"

    def results(ids: list[str]) -> dict[str, list]:
        return {"ids": ids} | ({"decoded": [encoder(tokenizer).decode(i) for i in ids]} if decoded else {})

    def make():
        e = encoder(tokenizer)
        return lambda texts: results(e.texts([t.decode("utf-8", "replace") for t in texts]))

    def cut():
        e = encoder(tokenizer)
        return lambda texts: {
            "pieces": [[{"kind": k, "piece": p} for k, p in e.cut(t.decode("utf-8", "replace"))] for t in texts]
        }

    def encode_piece(kinds: pd.Series, pieces: pd.Series) -> pd.Series:
        e = encoder(tokenizer)
        return pd.Series([e.piece(k, p) for k, p in zip(kinds, pieces, strict=True)], dtype=object)

    def together(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("place")
        ids = encoder(tokenizer).concatenate(pdf["kind"].tolist(), pdf["ids"].tolist())
        return pd.DataFrame({"doc_id": pdf["doc_id"].iloc[:1].tolist()} | results([ids]))

    rows = docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"))
    is_long = F.octet_length("text") >= LONG_BYTES
    # The place of a row in the table tells repeated and null ids apart.
    long = rows.filter(is_long).withColumn("row", F.monotonically_increasing_id())
    pieces = map_texts(long, "pieces array<struct<kind int, piece string>>", cut).select(
        "doc_id", "row", F.posexplode("pieces").alias("place", "cut")
    )
    spread = pieces.select("doc_id", "row", "place", "cut.*").repartition("row", "place")
    encoded = spread.withColumn("ids", F.pandas_udf(encode_piece, "string")("kind", "piece")).drop("piece")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    joined = encoded.groupBy("row").applyInPandas(together, f"doc_id {id_type}, {schema}")
    return map_texts(rows.filter(~is_long), schema, make).unionByName(joined)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The text of every row's ``ids``, as ``decoded``, with special tokens written out.

    All other columns are carried through.  Null ids are those of an empty text.
    """

    def make():
        e = encoder(tokenizer)
        return lambda ids: {"decoded": [e.decode(i.decode()) for i in ids]}

    return map_texts(encoded.withColumn("ids", utf8("ids")), "decoded string", make, "ids")

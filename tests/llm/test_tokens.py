"""Token counts, encoding and packing compared with the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from runlens.llm import bpe_codec, packing, token_counts

BYTE_BPE, WORD_BPE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def odd_texts():
    rng = random.Random(5)
    return [
        None, "", " ", "  a  b\n\n c ", "x<|endoftext|>y <|endoftext|> z", "don't it's 'S  ", "\n a", " \n", "a\x1c b\x85 c d",
        " ̈x ퟿ 　 c", "ΑΣ ΣΑΣ. İİ ß", "a" * 3001, "ab" * 2000, "é" * 700, "word, word. word.,., wörter.",
        "".join(rng.choice("etaoinshr") for _ in range(5000)), "".join(rng.choice(" aaathe,.1é\n") for _ in range(5000)),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, one of them twice, one without id, and a column named like a result."""
    rows = [(i, t, 7) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", 7)], "doc_id long, text string, n_tokens int").repartition(3)


def test_counts_equal_the_library(docs):
    library = Tokenizer.from_file(BYTE_BPE)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = token_counts.count_tokens(docs, BYTE_BPE, limit=2).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        n = len(library.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len(texts[row.doc_id].encode()), n > 2)


@pytest.mark.parametrize("long_bytes, piece", [(1 << 18, 1 << 15), (100, 300)])
def test_encoding_and_decoding_equal_the_library(docs, monkeypatch, long_bytes, piece):
    """The second case spreads most texts over tasks and cuts long words."""
    monkeypatch.setattr(bpe_codec, "LONG_BYTES", long_bytes)
    monkeypatch.setattr(bpe_codec, "PIECE_CHARS", piece)
    library = Tokenizer.from_file(WORD_BPE)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = bpe_codec.encode(docs, WORD_BPE, decoded=True).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == " ".join(map(str, ids))
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    again = bpe_codec.decode(bpe_codec.encode(docs, WORD_BPE), WORD_BPE).collect()
    assert {r.decoded for r in again} == {r.decoded for r in got}


def test_joins_of_cut_words_equal_whole_words():
    """Tree concatenation at every place of words that merge across the cut."""
    encoder = bpe_codec.encoder(WORD_BPE)
    for word in ("a" * 41, "internationalization" * 3, "thethethethe"):
        whole = encoder.encode(encoder.table.symbols(word))
        for cut in range(1, len(word)):
            left = encoder.encode(encoder.table.symbols(word[:cut], ends=False))
            assert encoder.join(left, encoder.encode(encoder.table.symbols(word[cut:]))) == whole


def test_letters_are_encoded_once_in_any_case_and_with_any_signs():
    encoder = bpe_codec.Encoder(bpe_codec.merge_table(WORD_BPE))
    library, asked = encoder.library, []
    encoder.library = lambda words: asked.extend(words) or library(words)
    text = "Wörter wörter, WÖRTER. (wörter) don't"
    assert encoder.texts([text, text]) == [" ".join(map(str, Tokenizer.from_file(WORD_BPE).encode(text).ids))] * 2
    assert sorted(filter(None, asked)) == ["(wörter)", ",", ".", "don't", "wörter"]


def test_packed_pieces_restore_every_document(docs):
    library = Tokenizer.from_file(BYTE_BPE)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = packing.pack(docs, BYTE_BPE, capacity=64).toPandas()
    for doc_id, text in texts.items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        pieces = got[got.doc_id.isna() if doc_id is None else got.doc_id == doc_id].sort_values("piece").drop_duplicates("piece")
        assert pieces.length.sum() == len(ids) and (pieces.length[1:] == 64).all()
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    full = got.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert full.sum().max() <= 64
    assert (full.cumsum() - got.length == got.offset).all()
    assert full.ngroups <= 1.2 * got.length.sum() / 64 + 1


def test_latin_texts_are_encoded_whole():
    """Their ids are the tokenizer's, and no word of them has to be remembered."""
    ids, tokenizer = packing.TokenIds(BYTE_BPE), Tokenizer.from_file(BYTE_BPE)
    rng = random.Random(5)
    parts = ["a", "Éß", "one", " ", "  ", "\n", "\x1c", "\x85", "\xa0", "'s", "'S", "12", "²", "ª", "_", "!", "...", "\r\n", "\x00"]
    latin = ["".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(2000)]
    others = [f"{text} {more}" for text, more in zip(latin, ["слово", "<|endoftext|>", "词 词", "x" * 600_000], strict=False)]

    def expected(texts):
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]

    assert ids.of_texts(latin) == expected(latin)
    assert not ids.words
    assert ids.of_texts(others + latin[:9]) == expected(others + latin[:9])


def test_words_remembered_for_packing_stay_few():
    """Workers keep them beside Spark's own memory, however many different words there are."""
    ids = packing.TokenIds(BYTE_BPE)
    for start in range(0, 600_000, 20_000):
        ids.of_texts([" ".join(f"w{i}" for i in range(start, start + 20_000))])
        assert len(ids.words) <= 320_000


def test_remembered_words_of_other_alphabets_stay_few():
    ids = packing.TokenIds(BYTE_BPE)
    most = 0
    for start in range(0, 600_000, 20_000):
        ids.of_texts([" ".join(f"ж{i}" for i in range(start, start + 20_000))])
        most = max(most, len(ids.words))
    assert 20_000 <= most <= 320_000


def test_sum_of_squares_rule():
    """Every placement leaves the least sum of squares that any choice would."""
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 20, 300)
    sequence, offset = packing.place(lengths, 20)
    gaps: dict[int, int] = {}
    for i in np.argsort(-lengths, kind="stable"):
        def total(changed):
            count = np.bincount([g for g in {**gaps, **changed}.values()], minlength=21)
            return int((count[1:20] ** 2).sum())

        options = [total({s: g - lengths[i]}) for s, g in gaps.items() if g >= lengths[i]]
        options.append(total({-1: 20 - lengths[i]}))
        before = gaps.get(sequence[i], 20)
        assert offset[i] == 20 - before
        gaps[sequence[i]] = int(before - lengths[i])
        assert total({}) == min(options)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(none, BYTE_BPE).count() == 0
    assert bpe_codec.encode(none, WORD_BPE).count() == 0
    assert packing.pack(none, BYTE_BPE).count() == 0

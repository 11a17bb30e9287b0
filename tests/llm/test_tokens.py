"""Token ids against the public tokenizer libraries, and exact round trips."""

import os
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from proxlex.llm import byte_bpe, pieces
from proxlex.llm.token_files import TOKENIZER_FILE, WaveletMatrix, read_index, write_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, byte_bpe.RANKS_FILE)


def texts(count=400):
    rng = random.Random(1)
    parts = ["'s", "'", "'re", "'l", "l", " ", "  ", "\n", "\t", "a", "é", "1", "²", "!", "'ve", "\x85",
             "\xa0", "\x1c", "中", "\U0001f389", "ing", "the", "THE", "'T", "́", "<|endoftext|>"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 15))) for _ in range(count)]
    return [None, "", "zq" * 3000, "a" * 2001, " " * 99, *made]


def test_ids_equal_the_library(spark):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS),
                                special_tokens={})
    data = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, 7) for i, t in data], "doc_id long, text string, decoded int")
    coded = byte_bpe.encode(docs, RANKS)
    assert coded.columns == ["doc_id", "text", "decoded", "token_ids"]
    both = byte_bpe.decode(coded, RANKS).collect()
    assert {r["doc_id"]: r["token_ids"] for r in both} == {
        i: library.encode_ordinary(t or "") for i, t in data}
    assert all(bytes(r["decoded"]) == (r["text"] or "").encode() for r in both)
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0), RANKS), RANKS).count() == 0


def test_long_texts_are_cut_without_a_trace(monkeypatch):
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(RANKS))
    data = [" ".join(filter(None, texts(60))), "x", "y  z " * 50]
    whole = pieces.encode_texts(data, encoder.encode_all, "whole")
    monkeypatch.setattr(pieces, "BLOCK_CHARS", 50)
    cut = pieces.encode_texts(data, encoder.encode_all, "cut")
    assert all((a == b).all() for a, b in zip(whole, cut))


def test_known_pieces_are_not_encoded_again(monkeypatch):
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(RANKS))
    data = [*texts(60), *[f"w{i} w{i * 7}" for i in range(3000)]]
    asked = []

    def encode(pieces_of_block):
        asked.extend(pieces_of_block)
        return encoder.encode_all(pieces_of_block)

    want = pieces.encode_texts(data, encode, "roomy")
    first = len(asked)
    again = pieces.encode_texts(data, encode, "roomy")
    assert len(asked) == first == len(set(asked))
    monkeypatch.setattr(pieces, "SLOT_BITS", 4)  # most pieces find no place in so small a table
    monkeypatch.setattr(pieces, "BLOCK_CHARS", 500)
    crowded = pieces.encode_texts(data, encode, "crowded")
    assert all((a == b).all() and (a == c).all() for a, b, c in zip(want, again, crowded))


def test_wavelet_matrix_of_wide_values():
    values = np.random.default_rng(3).integers(0, 1 << 20, 3000)
    assert (WaveletMatrix.from_bytes(WaveletMatrix.of(values).to_bytes()).values() == values).all()


def test_wavelet_matrix():
    rng = np.random.default_rng(2)
    for size, top in ((0, 1), (1, 1), (9, 1), (3000, 40), (5000, 50257)):
        values = rng.integers(0, top, size)
        matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(values).to_bytes())
        assert (matrix.values() == values).all()
        for at in rng.integers(0, size, 20) if size else ():
            value = int(values[at])
            assert matrix.access(int(at)) == value
            before = int((values[:at] == value).sum())
            assert matrix.rank(value, int(at)) == before
            assert matrix.select(value, before) == at
        assert matrix.rank(1 << 20, size) == 0


def test_files_give_back_all_ids(spark, scratch):
    path = os.path.join(FOLDER, TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    data = list(enumerate(texts()))
    random.Random(4).shuffle(data)
    docs = spark.createDataFrame(data, "doc_id long, text string")
    write_tokens(docs, f"{scratch}/tokens", path)
    got = {r[0]: tuple(r)[1:] for r in read_index(spark, f"{scratch}/tokens").collect()}
    start, want = 0, {}
    for i, text in sorted(data):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    assert got == want
    write_tokens(docs.limit(0), f"{scratch}/none", path)
    assert read_index(spark, f"{scratch}/none").count() == 0

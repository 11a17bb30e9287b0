"""Byte-level BPE encoding and decoding as a reduction over a tree.

The encodings of two neighbouring byte strings determine that of their
concatenation, so pieces are encoded by halves.  Joining two halves encodes a
window of tokens around the border anew and grows it until the tokens next to
it are stable: a sequence is the encoding of its bytes exactly if every two
neighbours are the encoding of theirs.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from proxlex.llm.pieces import encode_texts
from proxlex.llm.words import groups, list_column, ragged, worker_cache

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LEAF_BYTES = 8
KNOWN_STRINGS = 100_000
DECODE_IDS = 1 << 19


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (a base64 token and its id on each line)."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Encoder:
    """Encodes byte strings by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.short: dict[bytes, list[int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, piece: bytes) -> list[int]:
        """The encoding of a short string: merge the lowest-ranked pair until none is left."""
        known = self.short.get(piece)
        if known is not None:
            return known
        if piece in self.ranks:
            out = [self.ranks[piece]]
        else:
            parts = [piece[i:i + 1] for i in range(len(piece))]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i)
                               for i in range(len(parts) - 1))
                if rank == 1 << 60:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            out = [self.ranks[p] for p in parts]
        if len(self.short) >= KNOWN_STRINGS:
            self.short.clear()
        self.short[piece] = out
        return out

    def stable(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are next to each other."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= KNOWN_STRINGS:
                self.pairs.clear()
            known = self.pairs[left, right] = (
                self.merge(self.tokens[left] + self.tokens[right]) == [left, right])
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two encoded strings, one after the other."""
        if not left or not right:
            return left + right
        if self.stable(left[-1], right[0]):
            return left + right
        width = 1
        while True:
            before, after = left[:-width], right[width:]
            middle = self.merge(b"".join(map(self.tokens.__getitem__, left[-width:] + right[:width])))
            if ((not before or self.stable(before[-1], middle[0]))
                    and (not after or self.stable(middle[-1], after[0]))):
                return before + middle + after
            width *= 2

    def encode(self, piece: bytes) -> list[int]:
        """The encoding of one piece, by halves."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(piece) <= LEAF_BYTES:
            return self.merge(piece)
        # joined level by level, so that no string is too long for the call stack
        level = [self.merge(piece[i:i + LEAF_BYTES]) for i in range(0, len(piece), LEAF_BYTES)]
        while len(level) > 1:
            level = [self.join(*level[i:i + 2]) if i + 1 < len(level) else level[i]
                     for i in range(0, len(level), 2)]
        return level[0]

    def encode_all(self, pieces: list[str]) -> list[list[int]]:
        return [self.encode(p.encode()) for p in pieces]


def _encoder(ranks, path: str) -> Encoder:
    cache = worker_cache()
    if ("encoder", path) not in cache:
        cache["encoder", path] = Encoder(ranks.value)
    return cache["encoder", path]


def encode(docs: DataFrame, ranks_file: str, text: str = "text", name: str = "token_ids") -> DataFrame:
    """The documents with the token ids of their text in column ``name``.

    A NULL or empty text has no tokens.  The file is read once, where the job
    is started, and sent to the tasks.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, ranks_file)
        for batch in groups(batches, "_text"):
            ids, bounds = encode_texts(batch.column("_text").to_pylist(), encoder.encode_all,
                                       f"pieces {ranks_file}")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], list_column(ids, bounds, pa.int32())],
                names=[*batch.schema.names[:-1], "_ids"])

    own = [c for c in docs.columns if c != name]
    source = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(own)],
                         F.col(text).alias("_text"))
    schema = StructType([*source.schema.fields[:-1], StructField("_ids", ArrayType(IntegerType()))])
    return source.mapInArrow(run, schema).toDF(*own, name)


def decode(docs: DataFrame, ranks_file: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """The documents with the bytes of their token ids in column ``name``; NULL ids give none."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted((i, t) for t, i in ranks.value.items())
        length = np.zeros(tokens[-1][0] + 1, dtype=np.int64)
        length[[i for i, _ in tokens]] = [len(t) for _, t in tokens]
        begin = np.cumsum(length) - length
        data = np.frombuffer(b"".join(t for _, t in tokens), dtype=np.uint8)
        for batch in batches:
            counts = pc.fill_null(pc.list_value_length(batch.column("_ids")), 0).to_numpy()
            total = np.cumsum(counts, dtype=np.int64)
            low = 0
            while low < batch.num_rows:
                done = total[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(total, done + DECODE_IDS, side="right")))
                part, count = batch.slice(low, high - low), counts[low:high]
                low = high
                flat = part.column("_ids").flatten().to_numpy(zero_copy_only=False)
                size = np.concatenate([[0], np.cumsum(length[flat])])
                bounds = size[np.concatenate([[0], np.cumsum(count)])]
                joined = data[ragged(begin[flat], length[flat])]
                out = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                    None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(joined)])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], out],
                                                 names=[*part.schema.names[:-1], "_bytes"])

    own = [c for c in docs.columns if c != name]
    source = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(own)],
                         F.col(ids).alias("_ids"))
    schema = StructType([*source.schema.fields[:-1], StructField("_bytes", BinaryType())])
    return source.mapInArrow(run, schema).toDF(*own, name)


def round_trip_of_tables(spark, tables: str) -> DataFrame:
    """Digests of the token ids, and of the bytes they decode to, of every document of ``tables``.

    The vocabulary lies in the folder named by ``TOKENIZER_DIR``.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    coded = encode(docs, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256)
        .alias("ids_sha256"))
    return decode(coded, path).select("doc_id", "n_tokens", "ids_sha256",
                                      F.sha2("decoded", 256).alias("decoded_sha256"))

"""Token ids in files of wavelet matrices, readable by any position without unpacking the rest.

A shard holds the tokens of consecutive documents as a wavelet matrix: one
plane per bit of an id, from the highest; after each plane, positions with a
0 come before those with a 1.  Counts of ones at regular places make rank a
table look-up plus a few bytes, and rank alone gives the token at a position,
the number of times a token occurs before one, and the place of its k-th
occurrence.  Shards are rows of Parquet files, written in order of the
document key, so any file system that Spark reaches can hold them.
"""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, LongType, StructField, StructType)

from proxlex.llm.pieces import encode_texts
from proxlex.llm.words import groups, list_column, worker_cache
from proxlex.session import work_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKENIZER_FILE = "byte_bpe_50k.json"
END = 0
STEP_BYTES = 64
_ONES = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)


class WaveletMatrix:
    """A sequence of non-negative integers with access, rank and select."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes
        self.before = [np.concatenate([[0], np.cumsum(np.add.reduceat(
            _ONES[p], np.arange(0, len(p), STEP_BYTES), dtype=np.int64))]) if len(p)
            else np.zeros(1, dtype=np.int64) for p in planes]
        self.zeros = [size - int(b[-1]) for b in self.before]

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(np.max(values, initial=0)).bit_length())
        now, planes = np.asarray(values, dtype=np.uint16 if bits <= 16 else np.uint32), []
        for bit in reversed(range(bits)):
            one = (now & now.dtype.type(1 << bit)) != 0
            planes.append(np.packbits(one))
            now = np.concatenate([now.take(np.flatnonzero(~one)), now.take(np.flatnonzero(one))])
        return cls(len(now), planes)

    def to_bytes(self) -> bytes:
        """Number of planes (1 byte), length (8 bytes), then every plane, compressed."""
        pack = zlib.compressobj(1, strategy=zlib.Z_RLE)  # planes repeat bytes, hardly ever longer strings
        return (len(self.planes).to_bytes(1, "little") + self.size.to_bytes(8, "little")
                + pack.compress(b"".join(p.tobytes() for p in self.planes)) + pack.flush())

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        count, size = data[0], int.from_bytes(data[1:9], "little")
        bits = np.frombuffer(zlib.decompress(data[9:]), dtype=np.uint8)
        return cls(size, list(bits.reshape(count, -1)))

    def _rank(self, plane: int, at: int) -> int:
        """Ones of a plane before position ``at``."""
        byte, rest = divmod(at, 8)
        step = byte // STEP_BYTES
        bits = self.planes[plane]
        ones = int(self.before[plane][step]) + int(_ONES[bits[step * STEP_BYTES:byte]].sum())
        return ones + (int(_ONES[bits[byte] >> (8 - rest)]) if rest else 0)

    def access(self, at: int) -> int:
        """The value at a position."""
        value = 0
        for i, bits in enumerate(self.planes):
            one = int(bits[at >> 3]) >> (7 - (at & 7)) & 1
            ones = self._rank(i, at)
            at = self.zeros[i] + ones if one else at - ones
            value = value << 1 | one
        return value

    def rank(self, value: int, at: int) -> int:
        """How often a value occurs before position ``at``."""
        low, high = self._range(value, at)
        return high - low

    def _range(self, value: int, at: int) -> tuple[int, int]:
        low, high = 0, at
        if value >> len(self.planes):
            return 0, 0
        for i in range(len(self.planes)):
            ones = self._rank(i, low), self._rank(i, high)
            if value >> (len(self.planes) - 1 - i) & 1:
                low, high = self.zeros[i] + ones[0], self.zeros[i] + ones[1]
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def select(self, value: int, k: int) -> int:
        """The position of the k-th occurrence (from 0) of a value that occurs that often."""
        at = self._range(value, self.size)[0] + k
        for i in reversed(range(len(self.planes))):
            one = at >= self.zeros[i]
            target = at - self.zeros[i] if one else at
            low, high = 0, self.size
            while low < high:
                middle = (low + high) // 2
                ones = self._rank(i, middle + 1)
                if (ones if one else middle + 1 - ones) > target:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at

    def values(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.size, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for i, bits in reversed(list(enumerate(self.planes))):
            one = np.unpackbits(bits, count=self.size).view(bool)
            above = np.empty_like(out)
            above[np.flatnonzero(~one)] = out[:self.zeros[i]]
            above[np.flatnonzero(one)] = out[self.zeros[i]:] | out.dtype.type(1 << (len(self.planes) - 1 - i))
            out = above
        return out.astype(np.uint32)


def byte_characters() -> dict[int, str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def piece_encoder(definition: str):
    """Encode pieces with the vocabulary's model in the tokenizers library.

    The model takes one piece at a time, so the library need not split them
    again or follow their places in a text.
    """
    cache = worker_cache()
    key = "tokenizer", zlib.crc32(definition.encode())
    if key not in cache:
        from tokenizers import Tokenizer

        cache[key] = Tokenizer.from_str(definition).model
    tokenize, visible = cache[key].tokenize, byte_characters()

    def encode(pieces: list[str]) -> list[list[int]]:
        return [[token.id for token in tokenize(piece.encode().decode("latin-1").translate(visible))]
                for piece in pieces]
    return encode


def _shards(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = piece_encoder(definition.value)
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(groups(batches, "text")):
            ids, bounds = encode_texts(batch.column("text").to_pylist(), encode, "file pieces")
            ends = bounds[1:] + np.arange(len(bounds) - 1)
            tokens = np.full(len(ids) + len(ends), END, dtype=np.uint32)
            inside = np.ones(len(tokens), dtype=bool)
            inside[ends] = False
            tokens[inside] = ids
            everything = np.array([0, batch.num_rows])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int64()), pa.array([number], pa.int64()),
                 pa.array([len(tokens)], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(everything.astype(np.int32)), batch.column("key")),
                 list_column(ends + 1, everything, pa.int64()),
                 pa.array([WaveletMatrix.of(tokens).to_bytes()], pa.binary())],
                names=["part", "number", "size", "keys", "ends", "tokens"])
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, key: str = "doc_id",
                 text: str = "text") -> None:
    """Write the token ids of all documents, in ascending order of their key, to a new folder.

    Every document ends with the id 0; a NULL or empty text has no other.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = StructType([
        StructField("part", LongType()), StructField("number", LongType()),
        StructField("size", LongType()), StructField("keys", ArrayType(source.schema["key"].dataType)),
        StructField("ends", ArrayType(LongType())), StructField("tokens", BinaryType())])
    (source.repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(_shards(definition), schema).write.parquet(path))


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """``part``, ``number`` and ``start`` of every shard: the ids in all shards before it."""
    sizes = spark.read.parquet(path).select("part", "number", "size")
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).orderBy("part").collect()
    begins = list(accumulate((r["size"] for r in parts), initial=0))
    of_part = spark.createDataFrame([(r["part"], b) for r, b in zip(parts, begins)],
                                    "part long, begin long")
    own = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("earlier", F.coalesce(F.sum("size").over(own), F.lit(0)))
            .join(of_part, "part").select("part", "number", (F.col("begin") + F.col("earlier"))
                                          .alias("start")))


def read_index(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Per document of the files: its key, where its ids start, how many they are and their CRC-32."""
    shards = spark.read.parquet(path)
    kind = shards.schema["keys"].dataType.elementType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                values = WaveletMatrix.from_bytes(batch.column("tokens")[i].as_py()).values()
                keys = batch.column("keys")[i].values
                ends = batch.column("ends")[i].values.to_numpy()
                begins = np.concatenate([[0], ends[:-1]])
                checks = [zlib.crc32(values[a:b].astype("<u4").tobytes())
                          for a, b in zip(begins, ends)]
                same = lambda c: pa.array([batch.column(c)[i].as_py()] * len(keys), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [keys, same("part"), same("number"), pa.array(begins, pa.int64()),
                     pa.array(ends - begins, pa.int64()), pa.array(checks, pa.int64())],
                    names=["key", "part", "number", "offset", "n_tokens", "ids_crc32"])

    schema = StructType([StructField("key", kind), *[
        StructField(n, LongType()) for n in ("part", "number", "offset", "n_tokens", "ids_crc32")]])
    return shards.mapInArrow(run, schema).join(shard_starts(spark, path), ["part", "number"]).select(
        F.col("key").alias(key), (F.col("start") + F.col("offset")).alias("start"), "n_tokens",
        "ids_crc32")


def token_files_of_tables(spark, tables: str) -> DataFrame:
    """Write the token ids of every document of ``tables`` and read them back from the files.

    The vocabulary lies in the folder named by ``TOKENIZER_DIR``.
    """
    path = work_dir(spark, "tokens") + "/files"
    write_tokens(spark.read.parquet(f"{tables}/documents.parquet"), path,
                 os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_index(spark, path)

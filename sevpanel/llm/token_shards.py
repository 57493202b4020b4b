"""Token ids as wavelet-matrix shards: compressed files that answer questions about tokens.

A shard holds the ids of consecutive documents, each closed by an end id, as
bit-planes with rank and select. From the one file a reader gets the token at a
position, the count of a token in any range and the places where it occurs,
or the whole sequence.

File layout: the magic bytes, four little-endian 64-bit sizes (tokens, planes,
64-bit words in a plane, bytes of the document table), then the document table
(an Arrow stream with ``id`` and ``n_tokens``) and the planes, zstd-compressed.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevpanel.llm.bpe import text_coder, word_coder
from sevpanel.llm.files import read_file, write_file
from sevpanel.llm.wavelet import WaveletMatrix

MAGIC = b"WAVTOK01"
#: A shard is closed at the first document end after this many tokens.
SHARD_TOKENS = 4_000_000
#: Documents encoded at once.
TEXTS = 250


def shard_parts(ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray, bits: int) -> Iterator[bytes]:
    """The file of one shard, part by part."""
    sink = pa.BufferOutputStream()
    table = pa.table({"id": ids, "n_tokens": lengths.astype(np.int64)})
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    documents = sink.getvalue().to_pybytes()
    planes = WaveletMatrix.of(tokens.astype(np.uint16) if bits <= 16 else tokens, bits).planes
    pack = zstandard.ZstdCompressor(level=1)
    yield MAGIC + struct.pack("<4q", len(tokens), bits, len(planes[0]), len(documents)) + documents
    for plane in planes:
        packed = pack.compress(plane.tobytes())
        yield struct.pack("<q", len(packed)) + packed


class TokenShard:
    """A shard file in memory."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token shard")
        size, bits, words, table = struct.unpack_from("<4q", data, 8)
        documents = pa.ipc.open_stream(data[40 : 40 + table]).read_all()
        self.ids, self.lengths = documents["id"].combine_chunks(), documents["n_tokens"].to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        at, planes = 40 + table, []
        for _ in range(bits):
            (packed,) = struct.unpack_from("<q", data, at)
            planes.append(np.frombuffer(zstandard.decompress(data[at + 8 : at + 8 + packed]), "<u8", words))
            at += 8 + packed
        self.tokens = WaveletMatrix(planes, size)

    def count(self, token: int) -> int:
        return int(self.tokens.rank(token, self.tokens.size))

    def places(self, token: int) -> np.ndarray:
        """Positions in the shard where a token occurs."""
        return self.tokens.select(token, np.arange(self.count(token)))


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all texts, write them in ascending id order, and return the list of shards.

    Columns: ``path``, ``start`` (tokens in all shards before) and ``n_tokens``.
    Null text counts as empty, so it leaves the end id alone. Null ids come
    first; rows with equal ids follow each other by text. An empty table has
    no shards.
    """
    bits = max(1, (len(word_coder(tokenizer).pieces) - 1).bit_length())
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = text_coder(tokenizer), TaskContext.get().partitionId()
        ids, sizes, tokens, held, written = [], [], [], 0, 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/shard-{part:06d}-{written:06d}.wav"
            write_file(path, shard_parts(pa.concat_arrays(ids), np.concatenate(sizes), np.concatenate(tokens), bits))
            return pa.RecordBatch.from_pydict({"part": [part], "shard": [written], "path": [path], "n_tokens": [held]})

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                flat, lengths = coder.encode(some.column(1).to_pylist())
                flat, lengths = np.insert(flat, np.cumsum(lengths), end_id), lengths + 1
                ids.append(some.column(0))
                sizes.append(lengths)
                tokens.append(flat)
                held += len(flat)
                if held >= shard_tokens:
                    yield close()
                    ids, sizes, tokens, held, written = [], [], [], 0, written + 1
        if ids:
            yield close()

    dealt = rows.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
    shards = dealt.mapInArrow(run, "part long, shard long, path string, n_tokens long").collect()  # one small row for each file
    shards.sort(key=lambda s: (s.part, s.shard))
    starts = np.cumsum([0, *(s.n_tokens for s in shards)]).tolist()
    listed = [(s.path, start, s.n_tokens) for s, start in zip(shards, starts)]
    return docs.sparkSession.createDataFrame(listed, "path string, start long, n_tokens long").repartition(max(1, len(listed)))


def read_documents(shards: DataFrame, id_type: str = "long") -> DataFrame:
    """Per document of the shards: ``id``, ``start`` among all tokens, ``n_tokens`` and ``ids_crc32``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard(read_file(row["path"]))
                data = memoryview(shard.tokens.values().astype("<u4")).cast("B")
                ends = (shard.starts + shard.lengths).tolist()
                crcs = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(shard.starts.tolist(), ends)]
                yield pa.RecordBatch.from_arrays(
                    [shard.ids, pa.array(shard.starts + row["start"]), pa.array(shard.lengths), pa.array(crcs, pa.int64())],
                    ["id", "start", "n_tokens", "ids_crc32"])

    return shards.mapInArrow(run, f"id {id_type}, start long, n_tokens long, ids_crc32 long")


def count_token(shards: DataFrame, token: int) -> DataFrame:
    """How often a token occurs in each shard, from rank alone."""

    @F.udf("long")
    def count(path: str) -> int:
        return TokenShard(read_file(path)).count(token)

    return shards.select("path", count("path").alias("n"))


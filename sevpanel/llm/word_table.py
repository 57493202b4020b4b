"""BPE encoding through a table of distinct words, and decoding through a table of pieces.

Encoding a word costs far more than looking it up, so every distinct word of
the corpus is encoded once:

1. tasks split their documents into words and write each block of documents
   as its distinct words plus one small number for each word of a text;
2. the words are dealt out by hash, and the task that gets a word encodes it
   once for all blocks;
3. the ids return to their blocks and take the place of the numbers.

Only words and numbers are shuffled, never texts, and what a task holds is
bounded by a block of documents and a capped word memory.

Rows are treated one by one: null text counts as empty, repeated rows and null
or repeated ids give a row each, and columns other than the two named ones are
ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sevpanel.llm.bpe import word_coder
from sevpanel.llm.components import fixed

#: A task forgets the words it has encoded when it knows this many.
KNOWN_WORDS = 300_000
#: Texts in a block: more of them share more words, but take more memory.
BLOCK_TEXTS = 4_000
#: Texts put together from ids at once.
TEXTS = 500

WORDS = pa.schema([("block", pa.int64()), ("owner", pa.int32()), ("words", pa.binary()), ("lengths", pa.binary())])
IDS = pa.schema([("block", pa.int64()), ("owner", pa.int32()), ("tokens", pa.binary()), ("counts", pa.binary())])


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        n = self[word] = len(self)
        return n


def _pack(values: np.ndarray) -> bytes:
    """Unsigned 32-bit integers, byte by byte: the high bytes are mostly zero and compress away."""
    return zlib.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _pack_words(words: list[str]) -> tuple[bytes, bytes]:
    raw = [w.encode() for w in words]
    return zlib.compress(b"".join(raw), 1), _pack(np.fromiter(map(len, raw), np.uint32, len(raw)))


def _unpack_words(text: bytes, sizes: bytes) -> list[bytes]:
    raw, ends = zlib.decompress(text), np.cumsum(_unpack(sizes).astype(np.int64)).tolist()
    return [raw[a:b] for a, b in zip([0, *ends], ends)]


def _owner(word: bytes, owners: int) -> int:
    return zlib.crc32(word) % owners


def _blocks(path: str):
    """Documents to blocks: ids, words per text, the numbers of the words, and the distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = word_coder(path), TaskContext.get().partitionId()
        blocks = (batch.slice(at, BLOCK_TEXTS) for batch in batches for at in range(0, batch.num_rows, BLOCK_TEXTS))
        for n, batch in enumerate(blocks):
            numbers, found, sizes = _Numbers(), [], []
            for text in batch.column(1):
                words = coder.split(text.as_py() or "")
                words[1:] = [" " + w for w in words[1:]]
                if not words[0]:
                    del words[0]
                sizes.append(len(words))
                found.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            words, lengths = _pack_words(list(numbers))
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part << 32 | n], pa.int64()), ids, pa.array([_pack(np.array(sizes, np.uint32))], pa.binary()),
                 pa.array([_pack(np.concatenate(found))], pa.binary()), pa.array([words], pa.binary()), pa.array([lengths], pa.binary())],
                ["block", "ids", "sizes", "numbers", "words", "lengths"])

    return run


def _dealt(owners: int):
    """The distinct words of each block, dealt out to their owners."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["block", "words", "lengths"]).to_pylist():
                dealt: list[list[bytes]] = [[] for _ in range(owners)]
                for w in _unpack_words(row["words"], row["lengths"]):
                    dealt[_owner(w, owners)].append(w)
                for owner, words in enumerate(dealt):
                    if words:
                        text, lengths = zlib.compress(b"".join(words), 1), _pack(np.fromiter(map(len, words), np.uint32, len(words)))
                        yield pa.RecordBatch.from_pylist([{"block": row["block"], "owner": owner, "words": text, "lengths": lengths}], WORDS)

    return run


def _encoded(path: str):
    """Ids of the words that a task owns; each distinct word is encoded once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, known = word_coder(path), {}
        for batch in batches:
            for row in batch.to_pylist():
                words = _unpack_words(row["words"], row["lengths"])
                if len(known) > KNOWN_WORDS:
                    known.clear()
                new = [w.decode() for w in words if w not in known]
                joined = [w for w in new if coder.cut.match(w)]
                if joined:
                    flat, ends = coder.encode_words([w[1:] for w in joined])
                    flat, ends = flat.astype("<u4").tobytes(), (ends * 4).tolist()
                    known.update((w.encode(), flat[a:b]) for w, a, b in zip(joined, [0, *ends], ends))
                known.update((w.encode(), coder.encode_text(w).astype("<u4").tobytes()) for w in new if not coder.cut.match(w))
                ids = [known[w] for w in words]
                yield pa.RecordBatch.from_pylist([{
                    "block": row["block"], "owner": row["owner"], "tokens": _pack(np.frombuffer(b"".join(ids), "<u4")),
                    "counts": _pack(np.fromiter(map(len, ids), np.uint32, len(ids)) // 4)}], IDS)

    return run


def _joined(id_column: str, owners: int, decoder: str | None):
    """A block with the ids of its words: one row for each document, with its decoded text if a tokenizer is given."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.select(["sizes", "numbers", "words", "lengths"]).to_pylist()[0]
        parts = sorted(right.to_pylist(), key=lambda r: r["owner"])
        counts = np.concatenate([np.zeros(0, np.int64), *(_unpack(r["counts"]) for r in parts)]).astype(np.int64)
        tokens = np.concatenate([np.zeros(0, np.int32), *(_unpack(r["tokens"]) for r in parts)]).astype(np.int32)
        # Words come back by owner, and within an owner in the block's own order.
        words = _unpack_words(row["words"], row["lengths"])
        place = np.empty(len(words), np.int64)
        place[np.argsort(np.fromiter((_owner(w, owners) for w in words), np.int64, len(words)), kind="stable")] = np.arange(len(words))
        numbers, starts = _unpack(row["numbers"]), np.concatenate([[0], np.cumsum(counts)])
        cuts, out = np.concatenate([[0], np.cumsum(_unpack(row["sizes"]).astype(np.int64))]), []
        texts: list[str] = []
        for first in range(0, len(cuts) - 1, TEXTS):  # some texts at a time, as these arrays are larger than the result
            own = cuts[first : first + TEXTS + 1]
            at = place[numbers[own[0] : own[-1]]]
            ends = np.concatenate([[0], np.cumsum(counts[at])])
            picked = tokens[np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], counts[at])]
            out.append(pa.ListArray.from_arrays(pa.array(ends[own - own[0]], pa.int32()), pa.array(picked, pa.int32())))
            if decoder:
                texts += [word_coder(decoder).decode(x.values.to_numpy()) for x in out[-1]]
        ids = pa.concat_arrays([x.flatten() for x in left.column("ids").chunks])
        table = pa.table([ids, pa.chunked_array(out, pa.list_(pa.int32()))], [id_column, "tokens"])
        return table.append_column("text", pa.array(texts, pa.string())) if decoder else table

    return run


def encode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
           decoded: bool = False, stored: bool = False) -> DataFrame:
    """Token ids of every text: columns ``id_column`` and ``tokens`` (array of int).

    With ``decoded``, the same tasks also decode the ids again, as :func:`decode`
    does, into a column ``text``.

    Blocks follow the order of rows, which may change if a lost shuffle is
    computed again. Rows are therefore written to the checkpoint folder first,
    unless ``stored`` says that they are read from files as they are.

    ``tokenizer`` is a byte-level BPE tokenizer file that every worker can
    read. Ids are those of encoding each whole text, without added special
    tokens.
    """
    rows = docs.select(F.col(id_column), F.col(text_column).cast("string"))
    rows = rows if stored else fixed(rows)
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = rows.schema[0].dataType.simpleString()
    blocks = rows.mapInArrow(
        _blocks(tokenizer), f"block long, ids array<{id_type}>, sizes binary, numbers binary, words binary, lengths binary"
    ).repartition(owners, "block")  # both uses below read this one shuffle
    ids = (
        blocks.mapInArrow(_dealt(owners), "block long, owner int, words binary, lengths binary")
        .repartition(owners, "owner")
        .mapInArrow(_encoded(tokenizer), "block long, owner int, tokens binary, counts binary")
    )
    return blocks.groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(
        _joined(id_column, owners, tokenizer if decoded else None),
        f"`{id_column}` {id_type}, tokens array<int>" + ", text string" * decoded)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The encoded rows (``tokens`` and one id column before it) with their ``text``.

    Joins ids to the tokenizer's pieces, a table as long as its vocabulary
    that each worker reads from the file. Null tokens give an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_coder(tokenizer)
        for batch in batches:
            for some in (batch.slice(at, TEXTS) for at in range(0, batch.num_rows, TEXTS)):
                texts = [coder.decode(x.values.to_numpy()) if x.is_valid else "" for x in some.column("tokens")]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], [*some.schema.names, "text"])

    rows = encoded.drop("text")
    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("text", StringType())]))

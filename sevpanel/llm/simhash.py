"""SimHash near-duplicates through a hierarchical index in Gray-code order.

Fingerprints within ``d`` differing bits agree on at least two of ``d + 2``
segments. The top level of the index is therefore dealt out by Spark: a node is
a pair of segments with the bits that its members share there. Below it, a task
sorts a node's fingerprints by Gray rank, where neighbours differ in few bits,
and groups them into blocks of blocks, each with a mask of the bits that all
its members share. Two blocks whose shared bits already differ in more than
``d`` places are dropped whole, and so are blocks that are linked already.

Only links that join parts of a node leave a task, fewer than it has members,
however many pairs there are. A node with more than ``node_rows`` fingerprints
is split into parts, and each pair of parts is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevpanel.llm.components import connected_components, fixed

_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
#: Children of an upper node, and pairs of blocks compared at once.
FANOUT, AT_ONCE = 16, 1 << 16


def fingerprint(text: str | None, words: int = 4) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer; 0 without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    line, digest = b" ".join(found), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(starts, ends[size - 1 :].tolist())), np.uint64, len(found) - size + 1)
    bytes_ = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(bytes_[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, words: int = 4, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """The documents with their SimHash; null and wordless texts get 0."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.withColumn(name, of(F.col(text_column)))


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """Positions of the codes in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots (each the smallest member's place) after linking the places a and b."""
    while True:
        x, y = roots[a], roots[b]
        if (x == y).all():
            return roots
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots = up


def linked(codes: np.ndarray, distance: int) -> np.ndarray:
    """For distinct fingerprints in Gray order: the first place of each one's component."""
    n = len(codes)
    roots = np.arange(n)
    for step in range(1, min(FANOUT, n - 1) + 1):  # neighbours first: most links of a dense group
        near = np.flatnonzero(np.bitwise_count(codes[:-step] ^ codes[step:]) <= distance)
        roots = _merge(roots, near, near + step)
    if n <= FANOUT + 1:
        return roots
    # Levels from single fingerprints up to one node: shared bits, and which bits are shared.
    levels = [(codes, np.full(n, ~np.uint64(0)))]
    while len(levels[-1][0]) > 1:
        bits, shared = levels[-1]
        at = np.arange(0, len(bits), FANOUT)
        shared = np.bitwise_and.reduceat(shared, at) & ~(np.bitwise_or.reduceat(bits, at) ^ np.bitwise_and.reduceat(bits, at))
        levels.append((np.bitwise_and.reduceat(bits, at) & shared, shared))
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > AT_ONCE:
            waiting += [(level, a[i : i + AT_ONCE], b[i : i + AT_ONCE]) for i in range(0, len(a), AT_ONCE)]
            continue
        bits, shared = levels[level]
        keep = np.bitwise_count((bits[a] ^ bits[b]) & shared[a] & shared[b]) <= distance
        a, b = a[keep], b[keep]
        if level == 0:
            roots = _merge(roots, a, b)
            continue
        # Blocks that lie in one component already have nothing to add.
        at = np.arange(0, n, FANOUT**level)
        low, high = np.minimum.reduceat(roots, at), np.maximum.reduceat(roots, at)
        keep = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
        a, b = a[keep], b[keep]
        if len(a):
            below = len(levels[level - 1][0])
            a, b = (np.broadcast_to(x, (len(a), FANOUT, FANOUT)).ravel() for x in (
                a[:, None, None] * FANOUT + np.arange(FANOUT)[:, None], b[:, None, None] * FANOUT + np.arange(FANOUT)))
            keep = (a <= b) & (b < below)
            waiting.append((level - 1, a[keep], b[keep]))
    return roots


def _node_links(distance: int):
    """Links within the nodes of the index that a task holds."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame])
            node = frame["node"].to_numpy()
            cut = int(np.searchsorted(node, node[-1])) if len(node) else 0  # the last node may go on in the next batch
            rest = frame.iloc[cut:]
            yield _links(frame.iloc[:cut], distance)
        if rest is not None:
            yield _links(rest, distance)

    return run


def _links(frame: pd.DataFrame, distance: int) -> pd.DataFrame:
    node, codes = frame["node"].to_numpy(), frame["code"].to_numpy().view(np.uint64)
    order = np.lexsort((_gray_rank(codes), node))
    node, codes = node[order], codes[order]
    starts = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]])) if len(node) else np.zeros(0, np.int64)
    sizes = np.diff([*starts, len(node)])
    a, b = [], []
    pairs = starts[sizes == 2]  # by far the most nodes with links
    near = pairs[np.bitwise_count(codes[pairs] ^ codes[pairs + 1]) <= distance]
    a.append(codes[near])
    b.append(codes[near + 1])
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        own = codes[start : start + size]
        roots = linked(own, distance)
        moved = np.flatnonzero(roots != np.arange(size))
        a.append(own[roots[moved]])
        b.append(own[moved])
    return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})


def fingerprint_links(codes: DataFrame, distance: int = 4, node_rows: int = 100_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``code`` within ``distance`` bits.

    Not every close pair is a row, but every close pair is connected by rows.
    """
    parts = distance + 2
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [sum(((1 << cuts[i + 1]) - (1 << cuts[i])) for i in pair) for pair in combinations(range(parts), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    code = F.col("code")
    nodes = codes.select(code, F.explode(F.array(*(F.xxhash64(F.lit(i), code.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))).alias("node"))
    large = nodes.groupBy("node").count().where(F.col("count") > node_rows).select("node", F.ceil(F.col("count") / node_rows).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1))
    dealt = nodes.join(large, "node", "left").select("code", "node", "parts", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
    pair = F.when(F.col("parts").isNull(), F.col("node")).otherwise(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")))
    dealt = dealt.select("code", pair.alias("node")).repartition("node").sortWithinPartitions("node")
    return dealt.mapInPandas(_node_links(distance), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, ``fingerprint`` and ``component_id``, the smallest id linked to it.

    Documents link if their fingerprints differ in at most ``distance`` bits,
    and links chain. Each row gets a row, repeated and null ids included; null
    ids are never the smallest unless a component has no other. Other columns
    are ignored.
    """
    rows = fixed(with_fingerprint(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), words).select("id", F.col("fingerprint").alias("code")))
    codes = fixed(rows.groupBy("code").agg(F.min("id").alias("id")))
    roots = connected_components(fingerprint_links(codes.select("code"), distance))
    roots = codes.join(roots.withColumnRenamed("node", "code"), "code", "left").select("code", "id", F.coalesce("root", "code").alias("root"))
    roots = fixed(roots)
    least = roots.groupBy("root").agg(F.min("id").alias("component_id"))
    of_code = roots.select("code", "root").join(least, "root").select("code", "component_id")
    return rows.join(of_code, "code").select(F.col("id").alias(id_column), F.col("code").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, words: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The row with the smallest id of each group of near duplicates, with all its columns.

    Groups are those of ``near_duplicates``. Rows count by id and text together,
    so ids may repeat: of equal rows one stays, and other texts of an id belong
    to their own groups. Null ids come last.
    """
    id_, text = F.col(id_column), F.col(text_column)
    key = F.concat(F.sha1(F.coalesce(text, F.lit(""))), F.coalesce(id_.cast("string"), F.lit("")))
    rows = with_fingerprint(docs.select(id_.alias("id"), text.alias("text"), key.alias("key")), words, name="code")
    least = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "key")).alias("least")
    codes = fixed(rows.groupBy("code").agg(least))
    roots = connected_components(fingerprint_links(codes.select("code"), distance)).withColumnRenamed("node", "code")
    kept = codes.join(roots, "code", "left").groupBy(F.coalesce("root", "code")).agg(F.min("least")["key"].alias("key"))
    own = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name, so it replaces none
    return docs.withColumn(own, key).dropDuplicates([own]).join(kept.select(F.col("key").alias(own)), own, "left_semi").select(*docs.columns)

"""Phrases whose words stand together far more often than chance explains.

Runs of words are counted in tries over hash tables (:class:`HatTrie`), one in
each task. A full trie spills whole subtrees as sorted runs, and Spark merges
the runs of each prefix. Tries hold a run's longest form only: the count of a
shorter phrase is that of its subtree.

The texts are read twice. The first pass counts words and pairs. A phrase that
occurs often has no rare pair in it, so the second pass counts only runs of
frequent pairs, looked up in a bitmap of fixed size; a pair that is let through
by mistake costs time and changes no count.

Words are known by 64-bit hashes of word and language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevpanel.llm.components import fixed
from sevpanel.llm.hat_trie import HatTrie, merged
from sevpanel.llm.rolling import mix, word_hashes
from sevpanel.llm.text_runs import TextRun, text_runs

#: Entries of a task's trie at which it spills half of them, and rows that a merging task holds unmerged.
FULL, PENDING = 600_000, 2_000_000
#: Bits of the map of frequent pairs.
PAIR_BITS = 1 << 27
_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BREAKS = _PIECE_ENDS.copy()
_BREAKS[[0x20, 0x09]] = True
#: Stands where a phrase has no further word.
_NONE = np.uint64(0)

RUN = "part int, rows binary, counts binary, langs array<string>, words array<string>"


def _salt(lang: str) -> np.uint64:
    data = np.frombuffer(lang.encode() + b"\0", np.uint8)
    return word_hashes(data, np.array([0]), np.array([len(data)]))[0]


def _word_ids(run: TextRun, langs: list[str], salts: dict[str, np.uint64]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, ids and texts of the words, and whether the next word stands in the same piece."""
    starts, ends, words, bounds = run.words(_BREAKS)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for lang in set(langs):
        salts.setdefault(lang, _salt(lang))
    own = np.array([salts[lang] for lang in langs], np.uint64)
    piece = np.cumsum(_PIECE_ENDS[run.data])[starts]
    follows = np.append(piece[1:] == piece[:-1], False)[: len(starts)]
    return starts, ends, np.maximum(mix(words + own[text]), np.uint64(1)), text, follows


def _pair_bits(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A pair's place in the bitmap."""
    return (mix(first * np.uint64(3) + second) % np.uint64(PAIR_BITS)).astype(np.int64)


def _spilled(trie: HatTrie, least: int, parts: int, prefix: int, names: dict[int, tuple[str, str]]) -> pa.RecordBatch:
    """Subtrees of a trie as sorted runs, one for each partition of their first ``prefix`` words."""
    rows, counts = trie.take(least)
    key = rows[:, 0]
    for i in range(1, prefix):
        key = mix(key) + rows[:, i]
    part = (mix(key) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    out = []
    for p, (a, b) in enumerate(zip(edges, edges[1:])):
        if a < b:
            own = rows[order[a:b]]
            known = [names[w] for w in np.unique(own[:, 0]).tolist()] if names else []
            out.append({"part": p, "rows": own.tobytes(), "counts": counts[order[a:b]].tobytes(),
                        "langs": [x for x, _ in known], "words": [x for _, x in known]})
    return pa.RecordBatch.from_pylist(out, pa.schema([
        ("part", pa.int32()), ("rows", pa.binary()), ("counts", pa.binary()), ("langs", pa.list_(pa.string())), ("words", pa.list_(pa.string()))]))


def _runs_of_pairs(texts: DataFrame, parts: int) -> DataFrame:
    """Sorted runs of every word with the next one of its piece, or 0, and the words' names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, names, salts = HatTrie(2), {}, {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for some in text_runs(batch.column(1)):
                own = langs[some.first : some.first + len(some.offsets) - 1]
                starts, ends, ids, text, follows = _word_ids(some, own, salts)
                if not len(ids):
                    continue
                data = some.data.tobytes()
                known, at = np.unique(ids, return_index=True)
                for word, a, b, t in zip(known.tolist(), starts[at].tolist(), ends[at].tolist(), text[at].tolist()):
                    if word not in names:
                        names[word] = own[t], data[a:b].decode()
                trie.add(np.stack([ids, np.where(follows, np.roll(ids, -1), _NONE)], axis=1))
                if trie.size > FULL:
                    yield _spilled(trie, trie.size // 2, parts, 1, names)
                    names = {word: names[word] for word in trie.root}
        if trie.size:
            yield _spilled(trie, trie.size, parts, 1, names)

    return texts.mapInArrow(run, RUN)


def _runs_of_phrases(texts: DataFrame, pairs: np.ndarray, longest: int, parts: int) -> DataFrame:
    """Sorted runs of 3 to ``longest`` words with frequent pairs only; shorter ones end in 0."""
    frequent = texts.sparkSession.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, salts, bits = HatTrie(longest), {}, frequent.value
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for some in text_runs(batch.column(1)):
                _, _, ids, _, follows = _word_ids(some, langs[some.first : some.first + len(some.offsets) - 1], salts)
                if len(ids) < 3:
                    continue
                at = _pair_bits(ids, np.roll(ids, -1))
                goes_on = np.append(follows & (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool), np.zeros(longest, bool))
                first = np.flatnonzero(goes_on[:-1] & goes_on[1:])
                if not len(first):
                    continue
                rows, whole, ids = np.zeros((len(first), longest), np.uint64), np.ones(len(first), bool), np.append(ids, np.zeros(longest, np.uint64))
                for i in range(longest):
                    rows[:, i] = np.where(whole, ids[first + i], _NONE)
                    whole &= goes_on[first + i]
                trie.add(rows)
                if trie.size > FULL // 2:
                    yield _spilled(trie, trie.size // 2, parts, 3, {})
        if trie.size:
            yield _spilled(trie, trie.size, parts, 3, {})

    return texts.mapInArrow(run, RUN)


def _frequent(rows: np.ndarray, counts: np.ndarray, length: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of a length among sorted rows that occur ``least`` times or more: where they begin, and how often."""
    at = np.flatnonzero(rows[:, length - 1] != 0)
    if not len(at):
        return at, at
    own = rows[at, :length]
    new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]).any(axis=1)]))
    n = np.add.reduceat(counts[at], new)
    return at[new[n >= least]], n[n >= least]


def _phrase_counts(runs: DataFrame, parts: int, width: int, lengths: range, least: int) -> DataFrame:
    """Merge the runs of each prefix: ``ids`` and count ``n`` of frequent phrases.

    Where runs have names, words get theirs (``lang``, ``word``), and a row
    without ids holds a language's total.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, names, pending = [(np.zeros((0, width), np.uint64), np.zeros(0, np.int64))], {}, 0
        for batch in batches:
            for row in batch.to_pylist():
                rows = np.frombuffer(row["rows"], np.uint64).reshape(-1, width)
                held.append((rows, np.frombuffer(row["counts"], np.int64)))
                pending += len(rows)
                if row["words"]:
                    names.update(zip(np.unique(rows[:, 0]).tolist(), zip(row["langs"], row["words"])))
                if pending > PENDING:
                    held, pending = [merged(*map(np.concatenate, zip(*held)))], 0
        rows, counts = merged(*map(np.concatenate, zip(*held)))
        out = []
        for length in lengths:
            at, n = _frequent(rows, counts, length, least)
            for ids, times in zip(rows[at, :length].view(np.int64).tolist(), n.tolist()):
                lang, word = names.get(ids[0] % 2**64, (None, None))
                out.append({"lang": lang, "ids": ids, "n": times, "word": word if length == 1 else None})
        totals: dict[str, int] = {}
        if names:
            at, n = _frequent(rows, counts, 1, 1)
            for word, times in zip(rows[at, 0].tolist(), n.tolist()):
                totals[names[word][0]] = totals.get(names[word][0], 0) + times
        out += [{"lang": lang, "ids": [], "n": n, "word": None} for lang, n in totals.items()]
        yield pa.RecordBatch.from_pylist(out, pa.schema([("lang", pa.string()), ("ids", pa.list_(pa.int64())), ("n", pa.int64()), ("word", pa.string())]))

    return runs.repartitionById(parts, F.col("part")).mapInArrow(run, "lang string, ids array<long>, n long, word string")


def _pair_map(pairs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size of frequent pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
            at = _pair_bits(first, second)
            yield pa.RecordBatch.from_pydict({"at": at >> 5, "bits": np.int64(1) << (at & 31)})

    words = pairs.select(F.col("ids")[0], F.col("ids")[1]).mapInArrow(run, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits"))
    found = words.toArrow()  # PAIR_BITS / 32 rows at most
    out = np.zeros(PAIR_BITS // 32, "<u4")
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint8)


def phrase_counts(docs: DataFrame, longest: int = 5, least: int = 100, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    Columns ``lang``, ``ids``, ``n`` and ``word``, as :func:`_phrase_counts` states.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")), F.col(text_column)).where(F.col(text_column) != "")
    short = fixed(_phrase_counts(_runs_of_pairs(texts, parts), parts, 2, range(1, 3), least))
    if longest < 3:
        return short.where(F.size("ids") <= longest)
    runs = _runs_of_phrases(texts, _pair_map(short.where(F.size("ids") == 2)), longest, parts)
    return fixed(short.unionByName(_phrase_counts(runs, parts, longest, range(3, longest + 1), least)))


def mine_collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2_000, cover: int = 100,
                      text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much they exceed chance.

    Texts are lower-cased (A-Z), cut into pieces at ``. , ; : ! ?`` and line
    breaks, and those into words at spaces and tabs. A phrase is scored at its
    weakest cut into two parts with ``l`` and ``r`` occurrences: 1000 times its
    own count ``a`` times the language's words ``n``, over ``l * r``, rounded
    down. A phrase goes if a longer one that contains it has ``cover`` per cent
    of its occurrences. Null text counts as empty, null language as ``und``.
    """
    counts = phrase_counts(docs, longest, least, text_column, lang_column)
    length = F.size("ids")
    totals = counts.where(length == 0).groupBy("lang").agg(F.sum("n").alias("total"))
    words = counts.where(length == 1).select("lang", F.col("ids")[0].alias("id"), "word")
    known = counts.where(length > 0).select("ids", "n")
    phrases = known.where(length > 1).withColumnRenamed("n", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), length - 1))).select(
        "ids", "a", "k", F.expr("slice(ids, 1, k)").alias("left"), F.expr("slice(ids, k + 1, size(ids) - k)").alias("right"))
    cuts = cuts.join(known.select(F.col("ids").alias("left"), F.col("n").alias("l")), "left").join(
        known.select(F.col("ids").alias("right"), F.col("n").alias("r")), "right")
    cuts = cuts.withColumn("id", F.col("ids")[0]).join(words.select("id", "lang"), "id").join(totals, "lang")
    score = F.expr("CAST(1000BD * a * total AS DECIMAL(38, 0)) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    weakest = cuts.groupBy("ids").agg(F.min(F.struct(score.alias("score"), "k", "lang", "a", "l", "r", F.col("total").alias("n"))).alias("cut"))
    inner = phrases.where(length > 2).select("a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(ids) - 1), m -> transform(sequence(1, size(ids) - m + 1), s -> slice(ids, s, m))))")).alias("ids"))
    covered = inner.groupBy("ids").agg(F.max("a").alias("longer"))
    scored = weakest.join(covered, "ids", "left").where((100 * F.coalesce("longer", F.lit(0)) < cover * F.col("cut.a")) | F.col("longer").isNull())
    scored = scored.select("ids", "cut.*")
    order = [F.col("score").desc(), F.col("a").desc()]
    best = fixed(scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top).drop("rank"))
    named = best.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id").groupBy("ids").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return best.join(named, "ids").withColumn("rank", place).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Filter audit, collocations and license notices against brute-force versions on small rows."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from sevpanel.llm import collocations, filter_audit, license_scan, queries
from sevpanel.llm.hat_trie import HatTrie

WORDS = "oak elm fir ash yew bay fig".split()


def words_of(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def made_up_texts(n, seed=1):
    """Texts invented for the tests: short and long ones, copies, symbols, capitals, empty ones and nulls."""
    rng = random.Random(seed)
    out = [None, "", " \n\t", "Ünï cödé " * 70, "AB " * 250, "x" * 50_000]
    while len(out) < n:
        if rng.random() < 0.3:
            out.append(rng.choice(out))
        else:
            size = rng.choice([5, 150, 199, 200, 400])
            pool = WORDS if rng.random() < 0.4 else [f"w{i}" for i in range(rng.choice([90, 300]))]
            text = " ".join(rng.choice(pool) for _ in range(size))
            out.append(text + rng.choice(["", "", " #", " ABCDEFGH" * 9]))
    return out


# --- filter audit ---------------------------------------------------------------

def failures(rows):
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, source in rows:
        text, words = text or "", words_of(text)
        yield doc_id, source or "", {
            x for x, bad in zip("ABCDE", (
                len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                re.search(r"[#$%&*|]", text) is not None, doc_id is not None and doc_id > first[text])) if bad}


def audit_by_hand(rows, labels):
    out = {}
    failed = list(failures(rows))
    for part in {p for _, p, _ in failed}:
        own = [(labels.get(i, (0, 0)), f) for i, p, f in failed if p == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            for _, f in own:
                shapley.update([x for x in order if x in f][:1])
        for order in permutations("ABCDE"):
            for step, x in enumerate(order, 1):
                before = set(order[: step - 1])
                gone = [(label, f) for label, f in own if x in f and not f & before]
                out[part, "".join(order), step] = (
                    sum(not f & (before | {x}) for _, f in own), len(gone), sum(x in f and bool(f & before) for _, f in own),
                    sum(f == {x} for _, f in own), sum(label[0] for label, _ in gone), sum(label[1] for label, _ in gone), shapley[x])
    return out


@pytest.mark.parametrize("slice_docs", [1 << 27, 40])
def test_filter_audit(spark, monkeypatch, slice_docs):
    monkeypatch.setattr(filter_audit, "SLICE_DOCS", slice_docs)
    texts = made_up_texts(120)
    rng = random.Random(2)
    rows = [(i, t, rng.choice(["a", "a", "b", None, ""])) for i, t in enumerate(texts)]
    rows += [rows[20], (21, "another text with the same id", "b"), (None, texts[22], "a"), (None, texts[22], "a")]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 120, 3)}
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, failed int, quality string")
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(3, 1, 0), (4, None, None)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(filter_audit.failure_counts(docs, table)).collect()
    assert {(r[0], r[1], r[2]): tuple(r[3:]) for r in found} == audit_by_hand(rows, labels)


def test_filter_audit_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.failure_counts(docs, labels)).count() == 0


def test_sketch_clears_most_unique_texts_and_no_repeat(spark):
    rows = spark.range(4000).selectExpr("id", "unhex(sha2(string(IF(id < 3800, id, id % 100)), 256)) AS digest")
    kept = {r.id for r in filter_audit.possible_repeats(rows, 4000).collect()}
    assert kept >= {*range(100), *range(3800, 4000)} and len(kept) < 600


# --- collocations ---------------------------------------------------------------

def collocations_by_hand(rows, longest, least, top, cover):
    counts = defaultdict(Counter)
    for lang, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            for i in range(len(words)):
                for n in range(1, longest + 1):
                    if i + n <= len(words):
                        counts[lang or "und"][tuple(words[i : i + n])] += 1
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inner = defaultdict(int)
        for p, c in frequent.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inner[p[i:j]] = max(inner[p[i:j]], c)
        scored = []
        for p, a in frequent.items():
            if not (inner[p] and 100 * inner[p] >= cover * a):
                score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("full, top, cover", [(600_000, 2000, 100), (50, 5, 60)])
def test_collocations(spark, monkeypatch, full, top, cover):
    monkeypatch.setattr(collocations, "FULL", full)
    monkeypatch.setattr(collocations, "PENDING", 100)
    rng = random.Random(3)
    rows = [(None, "Oak elm. oak\telm, Oak  elm"), ("en", None), ("en", ""), ("de", " . ,"), ("en", "É é É é é"), ("en", "oak elm fir ash yew " * 300)]
    for i in range(60):
        text = "".join(rng.choice([*WORDS, "oak elm fir", "Ash Yew"]) + rng.choice([" ", " ", " ", ", ", "\n", "\t"]) for _ in range(rng.choice([3, 40, 200])))
        rows += [(rng.choice(["en", "en", "de", None]), text)] * rng.choice([1, 1, 4])
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "lang string, text string, n int, ids string")
    found = collocations.mine_collocations(docs.repartition(3), least=6, top=top, cover=cover)
    assert sorted(map(tuple, found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())) == collocations_by_hand(rows, 5, 6, top, cover)


def test_collocations_of_nothing(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_trie_counts_rows_in_order():
    rng = np.random.default_rng(4)
    rows = np.minimum(rng.zipf(1.4, (5000, 4)), 40).astype(np.uint64) << np.uint64(40)
    trie, taken = HatTrie(4, burst=30), []
    for at in range(0, len(rows), 700):
        trie.add(rows[at : at + 700])
        taken.append(trie.take(trie.size // 3))
    taken.append(trie.take(trie.size))
    counts = Counter()
    for run, n in taken:
        assert [tuple(r) for r in run.tolist()] == sorted({tuple(r) for r in run.tolist()})
        counts.update(dict(zip(map(tuple, run.tolist()), n.tolist())))
    assert trie.size == 0 and counts == Counter(map(tuple, rows.tolist()))


# --- license notices ------------------------------------------------------------

def notices_by_hand(text, notices, phrases, threshold):
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))

    words, exact, close = split(text), [], []
    for phrase, label in phrases.items():
        p = split(phrase)
        exact += [(label, i) for i in range(len(words)) if words[i : i + len(p)] == p]
    for label, notice in notices.items():
        n = split(notice)
        for at in range(0, len(words), len(n)):
            block = words[at : at + 2 * len(n)]
            share = len(set(block) & set(n)) / len(set(n))
            if share >= threshold:
                close.append((label, at, at + len(block), share))
    return len(words), sorted(exact), sorted(close)


def license_texts():
    """Texts invented for the tests: notices whole, damaged, repeated and cut short, among other words."""
    rng = random.Random(5)
    out = [None, "", "!!", "under the MIT license", "Under THE mit License under the mit license", "CC BY-NC 4.0", "under the", "word " * 30_000]
    for notice in license_scan.NOTICES.values():
        words = notice.split()
        for keep in (1.0, 0.9, 0.8, 0.7):
            some = [w for w in words if rng.random() < keep]
            out.append(" ".join([*(rng.choice(WORDS) for _ in range(rng.randrange(60))), *some, *(rng.choice(WORDS) for _ in range(rng.randrange(60)))]))
        out.append(" ".join(rng.sample(words, len(words)) * 3))
    return out


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_license_notices(spark, threshold):
    texts = license_texts()
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, licenses string")
    rows = {r.doc_id: r.licenses for r in license_scan.scan_licenses(docs, threshold=threshold).collect()}
    for i, text in enumerate(texts):
        n, exact, close = notices_by_hand(text, license_scan.NOTICES, license_scan.PHRASES, threshold)
        assert (rows[i].n_words, sorted(map(tuple, rows[i].phrases))) == (n, exact)
        assert [(a, b, c, pytest.approx(s)) for a, b, c, s in sorted(map(tuple, rows[i].notices))] == close


def test_license_notices_query(spark, scratch_dir):
    texts = license_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    for r in queries.license_notices(spark, scratch_dir).collect():
        n, exact, close = notices_by_hand(texts[r.doc_id], license_scan.NOTICES, license_scan.PHRASES, 0.8)
        at = [a for _, a in exact]
        assert tuple(r)[1:-1] == (n, len(exact), min(at, default=None), max(at, default=None), ",".join(sorted({x for x, _ in exact})),
                                  ",".join(sorted({x for x, *_ in exact + close})))
        assert r.score == pytest.approx(1.0 if exact else max((c[3] for c in close), default=0.0))


def test_license_notices_without_notices_or_rows(spark):
    docs = spark.createDataFrame([(1, "under the MIT license")], "doc_id long, text string")
    assert license_scan.scan_licenses(docs, notices={}, phrases={}).first().licenses == (4, [], [])
    assert license_scan.scan_licenses(docs.where("doc_id > 1")).count() == 0

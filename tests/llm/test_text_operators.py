"""Text operators against brute-force versions on small rows, odd ones included. All texts are made up."""

import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from sevpanel.llm import decontaminate, quality_rules, repeated_passages, simhash, toxicity, word_table
from sevpanel.llm.bpe import TextCoder, word_coder
from sevpanel.llm.components import connected_components
from sevpanel.llm.wavelet import WaveletMatrix

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer")


def texts(seed=5, n=60):
    """Random texts with shared passages, near copies, repeated rows, nulls and blanks."""
    rnd = random.Random(seed)
    words = ["ab", "Cd", "é", "x1", "lorem", "ipsum", "dolor", "sit", "amet", "of", "the", "#", "und"]
    passage = " ".join(rnd.choices(words, k=30))
    out = []
    for i in range(n):
        own = " ".join(rnd.choices(words, k=rnd.choice([0, 1, 5, 40, 90])))
        out.append(rnd.choice([own, own + "\n" + passage + "\n\n " + own, out[-1] if out else own, passage]))
    return [*out, None, "", " \n\t ", "word", "x " * 3000, "a b c\x1cd"]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with an extra column named like results of the operators."""
    rows = [(i * 3, t, "found", 1) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, fingerprint string, n_chars long").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_wavelet_matrix_answers_like_the_sequence():
    rng = np.random.default_rng(2)
    for n in (0, 1, 63, 256, 257, 3000):
        values = rng.integers(0, 40, n).astype(np.uint16)
        matrix = WaveletMatrix.of(values, 16)
        assert (matrix.values() == values).all() and (matrix.access(np.arange(n)) == values).all()
        for v in (0, 7, 39, 41):
            assert (matrix.rank(v, np.arange(n + 1)) == np.concatenate([[0], np.cumsum(values == v)])).all()
            places = np.flatnonzero(values == v)
            assert (matrix.select(v, np.arange(len(places) + 1)) == np.append(places, n)).all()


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(200, 200), (5, 4), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    groups = {}
    for node, root in found.items():
        groups.setdefault(root, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [list(range(41)), list(range(100, 120)), [200]]


def test_simhash_groups(docs, none):
    rows = docs.select("doc_id", "text").collect()
    codes = [simhash.fingerprint(r.text) for r in rows]
    for text, code in zip((r.text for r in rows), codes):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [simhash.xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert code % 2**64 == sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    least = [r.doc_id for r in rows]
    for _ in rows:
        least = [min(b for b, d in zip(least, codes) if ((c ^ d) % 2**64).bit_count() <= 4) for c in codes]
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == sorted(zip([r.doc_id for r in rows], codes, least))
    assert simhash.near_duplicates(none).count() == 0


def test_near_copies_are_dropped_by_row(spark):
    a, b, c = (" ".join(random.Random(i).choices("abcdefghijklmnop", k=80)) for i in range(3))
    docs = spark.createDataFrame([(1, a), (1, a), (2, a), (2, b), (3, c), (None, c), (None, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (3, c), (None, None)], key=str)


def test_a_split_node_links_like_a_whole_one(spark):
    codes = np.unique(np.random.default_rng(1).integers(0, 1 << 14, 400)) * 0x10001
    frame = spark.createDataFrame([(int(c),) for c in codes], "code long")
    roots = []
    for rows in (10_000, 50):
        found = {r.node: r.root for r in connected_components(simhash.fingerprint_links(frame, 2, node_rows=rows)).collect()}
        groups = {}
        for node, root in found.items():
            groups.setdefault(root, set()).add(node)
        roots.append(sorted(map(sorted, groups.values())))
    assert roots[0] == roots[1]


@pytest.mark.parametrize("size", [1, 7, 20])
def test_repeated_passages(docs, none, size):
    rows = sorted(((r.doc_id, r.text) for r in docs.distinct().collect()))
    seen, expected = {}, {}
    for i, text in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - size + 1):
            if seen.setdefault(tuple(words[k : k + size]), i) < i:
                gone[k : k + size] = [True] * size
        expected[i] = (sum(gone), [w for w, g in zip(words, gone) if not g])
    found = repeated_passages.remove_repeats(docs, size).collect()
    assert len(found) == docs.count()
    for r in found:
        assert (r.n_removed, (r.text or "").encode().split()) == expected[r.doc_id]
    assert repeated_passages.remove_repeats(none, size).count() == 0


@pytest.mark.parametrize("block_chars", [decontaminate.BLOCK_CHARS, 200])
def test_benchmark_phrases(spark, docs, none, monkeypatch, block_chars):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block_chars)
    items = [(1, "LOREM ipsum of the"), (2, "word"), (3, None), (4, "--"), (5, texts()[3]), (5, texts()[3]), (6, "never seen here")]
    items = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    phrases = {}
    for item in items.collect():
        words = split(item.text)
        for k in range(max(1, len(words) - 4) if words else 0):
            phrases.setdefault(tuple(words[k : k + 5]), set()).add(str(item.item_id))
    original = {r.doc_id: r.text for r in docs.collect()}
    for r in decontaminate.decontaminate(docs, items, window=5, per_cent=5).collect():
        words, met = split(original[r.doc_id]), set()
        hit = [False] * len(words)
        for phrase, ids in phrases.items():
            for k in range(len(words) - len(phrase) + 1):
                if tuple(words[k : k + len(phrase)]) == phrase:
                    hit[k : k + len(phrase)] = [True] * len(phrase)
                    met |= ids
        assert (r.n_words, r.n_hit, set(r["items"])) == (len(words), sum(hit), met)
        assert r.contaminated == (sum(hit) > 0 and 20 * sum(hit) >= len(words))
        assert split(r.text) == ([w for w, h in zip(words, hit) if not h] if r.contaminated else words)
    assert decontaminate.decontaminate(none, items).count() == 0
    assert not decontaminate.decontaminate(docs, items.where("false")).where("contaminated").count()


def test_filters_on_the_result_do_not_repeat_the_cut(spark, docs):
    items = spark.createDataFrame([("a", "lorem ipsum")], "item_id string, text string")
    repeats = repeated_passages.remove_repeats(docs, size=7).where("n_removed = 0 OR text <> ''")
    phrases = decontaminate.decontaminate(docs, items, window=2).where("NOT contaminated OR n_hit < n_words")
    for found in (repeats, phrases):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


@needs_tokenizer
def test_bpe_ids_and_round_trip(docs, none):
    coder = word_coder(TOKENIZER)
    encoded = word_table.encode(docs, TOKENIZER)
    original = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = word_table.decode(encoded, TOKENIZER).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.tokens == coder.encode_text(original[r.doc_id]).tolist() and r.text == original[r.doc_id]
    assert word_table.encode(none, TOKENIZER).count() == 0


@needs_tokenizer
def test_word_wise_encoding_of_odd_strings():
    coder, rnd = word_coder(TOKENIZER), random.Random(1)
    parts = [" ", "  ", "\n", "a", "é", "1", "'s", ".", "<|endoftext|>", "\x1c", "\x85", "　", "漢", "ab", "\x00"]
    strings = ["".join(rnd.choices(parts, k=rnd.randint(0, 12))) for _ in range(2000)]
    ids, lengths = TextCoder(coder).encode(strings)
    assert ids.tolist() == [i for s in strings for i in coder.encode_text(s).tolist()] and len(lengths) == len(strings)


@needs_tokenizer
@pytest.mark.parametrize("most", [5, 100_000])
def test_text_coder_forgets_words_and_gives_the_same_ids(most):
    """Texts made up of words, special tokens and white space of all kinds, in batches that overflow the memory."""
    coder, rnd = word_coder(TOKENIZER), random.Random(8)
    parts = ["ab", "Cd,", "é", "don't", "\u4e2d\u6587", "\u201cx\u201d", "x1", "...", *coder.special_tokens]
    gaps = [" ", " ", " ", "\n", "  ", "\n\n", "\r\n", " \n", "\n ", "\t", "\u00a0", "\u3000", "\x1c", "\u2003 ", ""]
    texts = [None, "", " ", "\n", *("".join(rnd.choice(parts) + rnd.choice(gaps) for _ in range(rnd.randrange(30))) for _ in range(300)),
             *(rnd.choice(gaps) + f"w{i} w{i % 7} w{i}\nw{i}" for i in range(300))]
    text_coder = TextCoder(coder, most)
    for at in range(0, len(texts), 50):
        ids, lengths = text_coder.encode(texts[at : at + 50])
        expected = [coder.encode_text(t or "").tolist() for t in texts[at : at + 50]]
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == expected


def test_quality_counts(docs, none):
    for r in quality_rules.judge_quality(docs).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        places = {}
        for k in range(len(words) - 7):
            places.setdefault(tuple(words[k : k + 8]), []).append(k)
        hit = {j for v in places.values() if len(v) > 1 for k in v for j in range(k, k + 8)}
        m = r.metrics
        assert (m.n_words, m.word_chars, m.n_dup_lines, m.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(hit))
        assert m.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 20 or 100 * len(hit) > 30 * len(words)) and not (r.base_failed and r.kept)
    assert quality_rules.judge_quality(none).count() == 0


def test_toxicity_finds_held_out_examples(spark, none):
    rnd = random.Random(3)
    rows = []
    for i in range(900):
        toxic = i % 5 == 0
        words = ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(60)] + ["vile" + rnd.choice(["ness", "ly", ""])] * toxic  # an invented slur
        rows.append((i, " ".join(rnd.sample(words, len(words))), int(toxic)))
    rows += [(2000, None, None), (2001, "", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = frame.where("doc_id % 2 = 0").select("doc_id", "toxic")
    docs = frame.select("doc_id", "text")
    scored = toxicity.score(docs, toxicity.train(docs, labels)).join(frame.select("doc_id", "toxic"), "doc_id").where(toxicity.held_out()).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in scored]) > 0.97 and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.score(none, toxicity.train(none, labels)).count() == 0


def test_rare_marks_of_toxicity_count_beyond_the_fitting_sample(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(3000):
        slur = [] if i % 5 else ["grubnax" if i % 100 == 0 else "vileness"]  # invented slurs
        rows.append((i, " ".join(["".join(rnd.choices("abcdefgh", k=5)) for _ in range(30)] + slur), int(i % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text"), frame.where("doc_id % 4 < 3").select("doc_id", "toxic"), most_positive=20, most_unlabelled=300)
    scored = toxicity.score(frame, model).where(toxicity.held_out()).collect()
    assert all(r.score >= 0.5 for r in scored if "grubnax" in r.text) and any("grubnax" in r.text for r in scored)
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in scored]) > 0.97


@pytest.mark.parametrize("overfitted", [False, True])
def test_slope_of_the_toxicity_risk(overfitted):
    """Against small steps of the risk; where the loss on negatives is below zero, the slope leads back up."""
    rng = np.random.default_rng(3)
    z = rng.normal(size=12)
    z[5:] -= 6 * overfitted
    z[:5] += 3 * overfitted
    positive, unlabelled = (w / w.sum() for w in (rng.random(5), rng.random(7)))

    def losses(z):
        as_toxic, as_clean = np.log1p(np.exp(-z)), np.log1p(np.exp(z))
        return 0.3 * positive @ as_toxic[:5], unlabelled @ as_clean[5:] - 0.3 * positive @ as_clean[:5]

    def risk(z):
        toxic, clean = losses(z)
        return -clean if overfitted else toxic + clean

    assert (losses(z)[1] < 0) == overfitted
    steps = [(risk(z + 1e-6 * unit) - risk(z - 1e-6 * unit)) / 2e-6 for unit in np.eye(12)]
    assert toxicity.risk_slope(z, positive, unlabelled, 0.3) == pytest.approx(steps, abs=1e-7)


def test_one_of_each_group_keeps_all_columns(spark):
    rows = [(i, t, f"own {i}", i) for i, t in enumerate(["one two three four five", "one two three four five", "other words stand here now", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, code long")
    assert sorted(map(tuple, simhash.one_of_each_group(docs).collect())) == [rows[0], rows[2], rows[3]]

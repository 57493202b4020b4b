"""The named text queries over small written tables, against brute-force versions. All texts are made up."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tokenizers
import xxhash

import corpus_pipeline
from sevpanel.llm import queries

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer")
VOCABULARY = "lorem ipsum dolor sit amet the of and # é X1 und der que".split()


def made_up_texts():
    rnd = random.Random(11)
    shared = " ".join(rnd.choices(VOCABULARY, k=70))
    out = [" ".join(rnd.choices(VOCABULARY, k=rnd.choice([3, 30, 200]))) for _ in range(20)]
    out += [f"{out[0]}\n{shared}", f"{shared} \n {out[1]}", shared, shared, None, "", " \t\n", "one", "line one\nline one\n\nline two", "w " * 4000]
    return out


DOCS = [(i * 2, t) for i, t in enumerate(made_up_texts())]
ITEMS = [(1, "Lorem IPSUM dolor"), (2, made_up_texts()[2]), (3, None), (10, "--"), (11, "one")]
PAGES = [(1, "http://A.org/es/x?q", "same"), (2, "https://example.org/es/", "same"), (3, None, None), (4, "no address", ""), (5, "http://x.example.org/en/12", "é"),
         (6, "http://a.com/de/", "same"), (7, "http://a.net/", '<link rel="canonical" href="http://a.com/de/">'), (8, "http://com/fr/#x", None)]


@pytest.fixture(scope="module", params=["full", "empty"])
def tables(request, spark, tmp_path_factory):
    """A folder of tables with extra columns named like results and helpers, and the rows in them."""
    folder, keep = str(tmp_path_factory.mktemp("tables")), request.param == "full"
    extra = "score string, key string, items string, metrics string, n_words string, tokens string, root string"
    rows = {
        "documents": ([(i, t, "en", "web", 1) for i, t in DOCS], "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": (ITEMS, "item_id long, text string"), "pages": (PAGES, "page_id long, url string, html string"),
        "labels": ([(i, int(i % 6 == 0), 1) for i, _ in DOCS], "doc_id long, toxic int, quality int")}
    for name, (data, schema) in rows.items():
        frame = spark.createDataFrame([(*r, *["mine"] * 7) for r in data], f"{schema}, {extra}")
        (frame if keep else frame.where("false")).write.parquet(f"{folder}/{name}.parquet")
    return folder, keep


def compare(found, expected: list[tuple], columns: str, keep: bool):
    assert found.dtypes == [tuple(c.split()) for c in columns.split(", ")]
    assert sorted(map(tuple, found.collect()), key=str) == (sorted(expected, key=str) if keep else [])


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@needs_tokenizer
def test_token_queries(spark, tables):
    coder = tokenizers.Tokenizer.from_file(TOKENIZER)
    shards, digests, start = [], [], 0
    for i, text in DOCS:
        ids = coder.encode(text or "", add_special_tokens=False).ids
        shards.append((i, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4").tobytes())))
        digests.append((i, len(ids), sha256(",".join(map(str, ids))), sha256(coder.decode(ids, skip_special_tokens=False))))
        start += len(ids) + 1
    compare(queries.token_shard_documents(spark, tables[0]), shards, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint", tables[1])
    compare(queries.word_table_bpe(spark, tables[0]), digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", tables[1])


def test_page_queries(spark, tables):
    first, archived = {}, []
    for i, _, html in PAGES:
        payload = (html or "").encode()
        response = first.setdefault(payload, i)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        archived.append((i, len(payload), digest, "response" if response == i else "revisit", None if response == i else response))
    compare(queries.archived_pages(spark, tables[0]), archived,
            "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint", tables[1])
    verdicts = [(1, "a.org", "/es/x", "org/", "allow"), (2, "example.org", "/es/", "example.org/es/", "block"), (3, "", "", None, "allow"), (4, "", "", None, "allow"),
                (5, "x.example.org", "/en/12", "example.org/en/1", "block"), (6, "a.com", "/de/", "com/de/", "block"), (7, "a.net", "/", None, "block"),
                (8, "com", "/fr/", "com/fr/", "allow")]
    compare(queries.url_verdicts(spark, tables[0]), verdicts, "page_id bigint, host string, path string, rule string, verdict string", tables[1])


def test_repeated_passages_query(spark, tables):
    seen, expected = {}, []
    for i, text in DOCS:
        words = words_of(text)
        gone = set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected.append((i, len(words), len(gone), sha256(" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert any(r[2] for r in expected)
    compare(queries.repeated_passages_removed(spark, tables[0]), expected, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string", tables[1])


def test_benchmark_query(spark, tables):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    phrases = {}
    for item, text in ITEMS:
        words = split(text)
        for k in range(max(1, len(words) - 12) if words else 0):
            phrases.setdefault(tuple(words[k : k + 13]), set()).add(str(item))
    expected = []
    for i, text in DOCS:
        words, hit, items = split(text), set(), set()
        for phrase, ids in phrases.items():
            for k in range(len(words) - len(phrase) + 1):
                if tuple(words[k : k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    items |= ids
        expected.append((i, len(words), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(words)))
    compare(queries.benchmark_hits(spark, tables[0]), expected,
            "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean", tables[1])


def fingerprint(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_query(spark, tables):
    codes = [fingerprint(t) for _, t in DOCS]
    least = [i for i, _ in DOCS]
    for _ in DOCS:
        least = [min(b for b, d in zip(least, codes) if (c ^ d).bit_count() <= 4) for c in codes]
    expected = [(i, f"{c:016x}", b) for (i, _), c, b in zip(DOCS, codes, least)]
    compare(queries.simhash_components(spark, tables[0]), expected, "doc_id bigint, fingerprint string, component_id bigint", tables[1])


def test_quality_query(spark, tables):
    found = queries.quality_verdicts(spark, tables[0])
    expected = []
    for i, text in DOCS:
        words, places = words_of(text), {}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        for k in range(len(words) - 7):
            places.setdefault(tuple(words[k : k + 8]), []).append(k)
        repeated = len({j for v in places.values() if len(v) > 1 for k in v for j in range(k, k + 8)})
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated)
        expected.append((i, *counts, len(words) < 20 or 100 * repeated > 30 * len(words)))
    assert found.schema["kept"].dataType.simpleString() == "boolean" and not found.where("base_failed AND kept").count()
    compare(found.drop("kept"), expected, "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean", tables[1])


@needs_tokenizer
def test_pipeline_stages(spark, tables):
    """Each stage but the last keeps the documents' own columns, and the whole run gives token counts and digests."""
    folder, keep = tables
    docs = queries.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, docs, folder)
        assert left.dtypes == docs.dtypes, name
        assert not left.where("score <> 'mine' OR key <> 'mine' OR items <> 'mine' OR metrics <> 'mine' OR n_words <> 'mine'").count(), name
        assert name == "toxicity" or (left.count() > 0) == keep, name
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    ids = [r.doc_id for r in found.collect()]
    assert len(ids) == len(set(ids)) and set(ids) <= {i for i, _ in DOCS} and (keep or not ids)

"""Archives, token shards, URL rules and chat windows on small made-up rows."""

import base64
import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sevpanel.llm import chat_windows, token_shards, url_rules, warc
from sevpanel.llm.bpe import word_coder
from sevpanel.llm.files import read_file
from sevpanel.llm.url_rules import Rule

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer")
def test_token_shards(spark, scratch_dir):
    docs = spark.createDataFrame([(5, "b c " * 50), (1, None), (3, "a a a"), (4, ""), (2, "z" * 5000)], "doc_id long, text string")
    shards = token_shards.write_shards(docs, scratch_dir, TOKENIZER, end_id=0, shard_tokens=60)
    expected, start = [], 0
    for r in sorted(docs.collect()):
        ids = [*word_coder(TOKENIZER).encode_text(r.text or "").tolist(), 0]
        expected.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_shards.read_documents(shards).collect())) == expected
    assert sum(r.n for r in token_shards.count_token(shards, 0).collect()) == 5
    shard = token_shards.TokenShard(read_file(shards.first().path))
    assert (shard.tokens.access(shard.places(0)) == 0).all()
    assert token_shards.read_documents(token_shards.write_shards(docs.where("false"), scratch_dir + "/none", TOKENIZER)).count() == 0


def test_archives_store_equal_payloads_once(spark, scratch_dir):
    pages = [(2, "http://a/é x", "same"), (1, None, "same"), (3, "http://b", None), (4, "http://c", "other\r\n\r\n"), (9, "http://d", "same")]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.id: r for r in warc.read_archives(warc.write_archives(pages, scratch_dir)).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in rows.items()} == {
        "1": ("response", None, 4), "2": ("revisit", "1", 4), "9": ("revisit", "1", 4), "3": ("response", None, 0), "4": ("response", None, 9)}
    assert rows["4"].payload == b"other\r\n\r\n" and rows["2"].payload_digest == warc.digest(b"same")


def test_an_id_with_two_payloads_keeps_both(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://a", "same"), (2, "http://b", "same"), (2, "http://b", "unique")], "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(pages, scratch_dir)).collect()
    assert sorted((r.id, r.record_type, bytes(r.payload or b"")) for r in rows) == [("1", "response", b"same"), ("2", "response", b"unique"), ("2", "revisit", b"")]


def test_reader_skips_damage():
    """Deliberately corrupted archive: cut, overwritten and foreign bytes between good records."""
    good = [warc.record(str(i), "http://x/", b"p%d" % i * 50, None, "2020-01-01T00:00:00Z") for i in range(4)]
    plain = zlib.decompress(good[3], 31)
    data = b"junk" + good[0] + good[1][:40] + good[2] + b"\x1f\x8b\x08zz" + plain[:-60] + plain
    found = list(warc.salvage(data))
    assert [r["id"] for r in found if r["record_type"] != "gap"] == ["0", "2", "3"]
    assert [r["gap_bytes"] for r in found if r["record_type"] == "gap"] == [4, 40, 5 + len(plain) - 60]
    assert list(warc.salvage(b"")) == []


def test_reader_finds_all_records_of_a_member():
    """Several records in one gzip member, with deliberately corrupted bytes between them."""
    good = [warc.record(str(i), "http://x/", b"p%d" % i * 50, None, "2020-01-01T00:00:00Z") for i in range(4)]
    plain = [zlib.decompress(g, 31) for g in good]
    data = good[0] + gzip.compress(plain[1] + b"junk" + plain[2] + plain[3][:-9]) + good[3]
    found = [(r["offset"], r.get("id"), r.get("gap_bytes")) for r in warc.salvage(data)]
    start = len(good[0])
    assert found == [(0, "0", None), (start, "1", None), (start, None, 4), (start, "2", None), (start, None, len(plain[3]) - 9), (len(data) - len(good[3]), "3", None)]


def foreign_record(payload: bytes, kind: str = "response", http: str = "Server: x", **headers: str) -> bytes:
    """A record as other programs write it, unpacked."""
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + payload
    lines = ["WARC/1.0", f"WARC-Type: {kind}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
             *(f"{k.replace('_', '-')}: {v}" for k, v in headers.items())]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("said, good", [
    (f"sha1:{hashlib.sha1(b'page').hexdigest()}", True), (f"SHA-256:{hashlib.sha256(b'page').hexdigest()}", True),
    (f"sha256:{base64.b32encode(hashlib.sha256(b'page').digest()).decode()}", True), (f"md5:{hashlib.md5(b'page').hexdigest()}", True),
    ("blake3:abc", True), ("", True), (f"sha256:{hashlib.sha256(b'other').hexdigest()}", False), (f"md5:{hashlib.md5(b'other').hexdigest()}", False)])
def test_reader_knows_digests_of_other_programs(said, good):
    found = list(warc.salvage(foreign_record(b"page", WARC_Payload_Digest=said)))
    assert [r["record_type"] for r in found] == ["response" if good else "gap"]
    assert not good or (found[0]["payload"], found[0]["payload_digest"]) == (b"page", warc.digest(b"page"))


def test_reader_takes_odd_headers():
    """Header values made up to be malformed."""
    odd = [foreign_record(b"", "revisit", f"Content-Length: {n}") for n in ("12, 12", "x", "9" * 5000, "\u0663", "")]
    chunked = foreign_record(b"4\r\npage\r\n0\r\n\r\n", http="Transfer-Encoding: chunked", WARC_Payload_Digest=f"sha1:{warc.digest(b'page')}")
    assert [r["payload_bytes"] for r in warc.salvage(b"".join([*odd, chunked]))] == [12, None, None, None, None, 14]
    endless = b"WARC/1.0\r\nContent-Length: " + b"9" * 5000 + b"\r\n\r\n"
    assert [r["gap_bytes"] for r in warc.salvage(endless)] == [len(endless)]


@pytest.mark.parametrize("seed", range(25))
def test_reader_recovers_all_that_random_damage_leaves(seed):
    """Deliberately corrupted archives: bytes cut out, overwritten or put in at random places."""
    rnd = random.Random(seed)
    payloads = {str(i): rnd.randbytes(rnd.choice([0, 10, 3000])) for i in range(30)}
    records = [warc.record(i, "http://x/", p, None, "2020-01-01T00:00:00Z") for i, p in payloads.items()]
    if seed % 2:
        records = [zlib.decompress(r, 31) for r in records]
    hurt = set(rnd.sample(range(30), 8))
    for i in hurt:
        r, at, n = records[i], rnd.randrange(20, len(records[i]) - 12), rnd.randrange(1, 9)
        records[i] = rnd.choice([r[:at], r[:at] + rnd.randbytes(n) + r[at + n :], r[:at] + r[at + n :], r + rnd.randbytes(n)])
    data = b"".join(records)
    found = list(warc.salvage(data))
    read = {r["id"]: r["payload"] for r in found if r["record_type"] != "gap"}
    assert {str(i) for i in range(30) if i not in hurt} <= set(read)
    assert all(read[str(i)] == payloads[str(i)] for i in range(30) if i not in hurt)
    if seed % 2:  # no checksum covers the header of an unpacked record, so damage may change its id, but never a payload
        assert set(read.values()) <= set(payloads.values())
    else:
        assert all(p == payloads[i] for i, p in read.items())
    offsets = [r["offset"] for r in found]
    assert offsets == sorted(offsets) and sum(r.get("gap_bytes", 0) for r in found) <= sum(len(records[i]) for i in hurt)


def test_verdicts_spread_to_aliases(spark):
    pages = [(1, "http://bad.net/x"), (2, "https://m.bad.net/x/"), (3, "http://copy.example/y"), (4, "http://fine.net/"), (5, None), (6, "no url"),
             (7, "http://good.net/p"), (8, "http://mirror.net/p"), (9, "http://BAD.net/x?utm_source=z")]
    pages = spark.createDataFrame(pages, "page_id long, url string").selectExpr("*", "cast(null as string) as html")
    extra = spark.createDataFrame([("http://copy.example/y", "http://bad.net/x"), ("http://mirror.net/p", "http://good.net/p"), ("http://mirror.net/p", "http://evil.net/")], "a string, b string")
    rules = [Rule("bad.net", "/x", allow=False), Rule("good.net", "/", allow=True), Rule("evil.net", "/", allow=False)]
    judged = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge(pages, url_rules.page_links(pages).unionByName(extra), rules).collect()}
    assert judged == {1: ("bad.net/x", "block"), 2: ("bad.net/x", "block"), 9: ("bad.net/x", "block"), 3: (None, "block"), 4: (None, "allow"),
                      5: (None, "allow"), 6: (None, "allow"), 7: ("good.net/", "allow"), 8: (None, "allow")}


def test_rules_reach_pages_through_targets_that_are_no_pages(spark):
    pages = [(1, "http://a.example/", '<link rel="canonical" href="https://www.bad.net/x/">'), (2, "http://b.example/", '<meta http-equiv="refresh" content="0; url=http://bad.net/x/">'),
             (3, "http://c.example/", '<link rel="canonical" href="http://bad.net/good/">'), (4, "http://d.example/", '<link rel="canonical" href="http://other.net/">')]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    extra = spark.createDataFrame([("http://d.example/", "http://bad.net/z")], "a string, b string")
    rules = [Rule("bad.net", "/", allow=False), Rule("bad.net", "/good/", allow=True)]
    judged = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge(pages, url_rules.page_links(pages).unionByName(extra), rules).collect()}
    assert judged == {1: (None, "block"), 2: (None, "block"), 3: (None, "allow"), 4: (None, "block")}


@pytest.mark.parametrize("html, target", [
    ('<link href="https://a.org/x" rel="canonical">', "https://a.org/x"),
    ('<link rel="canonical" href="/x">', "http://b.org/x"),
    ("<LINK REL=canonical HREF=x?a=1&amp;b=2 />", "http://b.org/d/x?a=1&b=2"),
    ('<meta content="0; url=https://a.org/x" http-equiv="refresh">', "https://a.org/x"),
    ("<meta http-equiv=refresh content=\"5;URL='../x'\">", "http://b.org/x"),
    (f'<link rel="canonical" title="{"a > b " * 200}" href="//a.org/x">', "http://a.org/x"),
    ('<base href="http://c.org/e/"><link rel="canonical" href="x">', "http://c.org/e/x"),
    ('<!-- <link rel="canonical" href="/x"> --><link rel="icon" href="/i"><meta http-equiv="refresh" content="30"><link rel="canonical" href="http://[x">', None),
])
def test_declared_targets(spark, html, target):
    pages = spark.createDataFrame([("http://b.org/d/p", html)], "url string, html string")
    assert {r.b for r in url_rules.page_links(pages).where("a = 'http://b.org/d/p'").collect()} == {target} - {None}


def test_plain_addresses_keep_all_that_can_change_a_page(spark):
    urls = {"HTTP://A.org:80#top": "http://a.org/", "https://a.org:443/X?b=2&a=1#y": "https://a.org/X?b=2&a=1", "http://a.org:443?q=://z": "http://a.org:443/?q=://z",
            **{u: u for u in ("http://m.a.org/", "http://www.a.org/index.html", "http://a.org/index", "http://a.org/x/", "http://a.org/?ref=1")}}
    found = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_rules.plain_address(F.col("url"))).collect()
    assert dict(map(tuple, found)) == urls


def test_verdicts_against_a_search_of_the_link_graph(spark):
    """Random links between pages and addresses that are no pages, with repeated rows and a clashing column."""
    rnd = random.Random(6)
    urls = [f"http://{h}.example/{p}" for h in ("a", "b", "c", "www.d") for p in ("", "x", "x/y", "z?q=1") for _ in range(4)]
    pages = [(i, u, f'<link rel="canonical" href="{rnd.choice(urls)}{rnd.choice(["", "#f"])}">' * (rnd.random() < 0.3), "mine") for i, u in enumerate(urls[::2])]
    pages += [pages[3], (90, None, '<link rel="canonical" href="http://a.example/x">', None), (91, "", None, "mine"), (None, "http://b.example/z", "", "mine")]
    rules = [Rule("a.example", "/x", allow=False), Rule("d.example", "/x/", allow=True), Rule("d.example", "/z", allow=False)]

    def fits(url):
        host, _, path = (url or "").partition("://")[2].partition("/")
        found = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and ("/" + path.split("?")[0]).startswith(r.path)]
        return max(found, key=lambda r: len(r.name), default=None) if host else None

    links = {}
    for _, url, html, _ in pages:
        if url and html:
            target = html.split('"')[3].split("#")[0]
            links.setdefault(url, set()).add(target)
            links.setdefault(target, set()).add(url)
    expected = []
    for i, url, *_ in pages:
        group, more = {url}, [url]
        while more:
            new = links.get(more.pop(), set()) - group
            group |= new
            more += new
        own, others = fits(url), [r for r in map(fits, group) if r]
        allow = own.allow if own else any(r.allow for r in others) or not others
        expected.append((i, own and own.name, "allow" if allow else "block"))
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, verdict string")
    found = url_rules.judge(frame, url_rules.page_links(frame), rules)
    assert sorted(map(tuple, found.select("page_id", "rule", "verdict").collect()), key=str) == sorted(expected, key=str)
    assert {(r[1], r[2]) for r in expected} >= {(None, "block"), (None, "allow"), ("a.example/x", "block")}
    none = frame.where("false")
    assert url_rules.judge(none, url_rules.page_links(none), rules).count() == 0


def test_chat_windows_round_trip(spark):
    quoted = r"<|turn|>user\n </s>[INST] <\| \\ [\/INST] <|end|>"  # marks of templates as ordinary text
    turns = [(1, 0, "system", "be kind"), *((1, i, ("user", "assistant")[i % 2 == 0], f"{quoted} {i} " + "w " * (i * 7 % 50)) for i in range(1, 30)),
             (2, None, None, None), (2, 1, "assistant", ""), (None, 1, "user", "x"), (1, 29, "assistant", "tie")]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_windows(turns, budget=300, history=60)
    read = {r.conv_id: r for r in chat_windows.read_windows(windows).collect()}
    for conv in (1, 2, None):
        rows = [r for r in turns.collect() if r.conv_id == conv]
        rows.sort(key=lambda r: (r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
        assert [tuple(t) for t in read[conv].turns] == [(r.role or "", r.text or "") for r in rows]
        assert "".join(read[conv].learned) == "".join(r.text or "" for r in rows if r.role == "assistant")
    assert chat_windows.read_windows(chat_windows.format_windows(turns.where("false"))).count() == 0
    own = [r for r in windows.collect() if r.conv_id == 1]
    assert len(own) > 5 and all(r.formatted.startswith("<|turn|>system\nbe kind<|end|>") for r in own)


def test_roles_with_line_breaks_come_back(spark):
    """Roles made up of line breaks, backslashes and marks of templates."""
    roles = ["user\nx", "a\\nb", "<\n", "<\\n", "<\\\n|>", "\n", "<|turn|>\n<|end|>", ""]
    turns = spark.createDataFrame([(1, i, r, f"{i}\n") for i, r in enumerate(roles)], "conv_id long, turn long, role string, text string")
    read = chat_windows.read_windows(chat_windows.format_windows(turns, budget=20, history=5)).first()
    assert [tuple(t) for t in read.turns] == [(r, f"{i}\n") for i, r in enumerate(roles)]


@pytest.mark.parametrize("system", [True, False])
def test_windows_are_filled_one_after_the_other(spark, monkeypatch, system):
    monkeypatch.setattr(chat_windows, "STRETCH", 40)
    rnd = random.Random(9)
    sizes = [10] * system + [rnd.choice([5, 9, 20, 35, 130]) for _ in range(150)]  # tokens of each turn with its marks
    rows = [(1, i, "system" if system and i == 0 else "user", " ".join(["w"] * (n - 4)), "mine") for i, n in enumerate(sizes)]
    found = chat_windows.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window string"), budget=150, history=30).collect()
    room, windows = 120 - 10 * system, []
    for i, n in enumerate(sizes):
        n *= not (system and i == 0)
        if i % 40 == 0 or filled and filled + n > room:
            windows.append([])
            filled = 0
        windows[-1].append(i)
        filled += n
    expected = []
    for k, own in enumerate(windows):
        again = [i for i in windows[k - 1] if sum(sizes[i : own[0]]) <= 30 and not (system and i == 0)] if k else []
        expected.append((own[0] + 1, [0] * (system and k > 0) + again, own))
    for r, (window, again, own) in zip(sorted(found, key=lambda r: r.window), expected, strict=True):
        shown = [len(piece.split("\n", 1)[1].removesuffix("<|end|>\n").split()) + 4 for piece in r.formatted.split("<|turn|>")[1:]]
        assert (r.window, r.n_repeated, shown) == (window, len(again), [sizes[i] for i in again + own])
        assert sum(shown) <= 150 or len(own) == 1


def test_exact_token_counts_decide_where_they_are_known(spark):
    turns = spark.createDataFrame([(1, i, "user", "w", n) for i, n in enumerate([40, 40, None, 1, 50])], "conv_id long, turn long, role string, text string, n long")
    windows = chat_windows.format_windows(turns, budget=60, history=0, tokens="n").collect()
    assert sorted(r.window for r in windows) == [1, 2, 5]

"""Web archives and URL filters, on small invented rows."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import random
import tracemalloc
from itertools import islice

import pyarrow.fs as pafs
import pytest

from deposit_analytics.llm import url_filters, warc


def day(text):
    return dt.date.fromisoformat(text)


def record(number, payload, refers_to=None):
    return warc.record_bytes(f"urn:page:{number}", "http://a.example/", payload,
                             hashlib.sha256(payload).hexdigest(), len(payload),
                             "2024-01-01T00:00:00Z", refers_to)


def salvaged(data):
    return list(warc.salvage(warc._Source(data=data)))


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_salvage_continues_after_damage(pack):
    members = [pack(record(i, b"payload %d " % i * 400)) for i in range(6)]
    start = len(members[0])
    # Made-up damage: the second record loses its middle, the fourth is overwritten.
    members[1] = members[1][:-60] + members[1][-40:]
    members[3] = b"\x1f\x8b\x08" + b"\x00" * 30
    rows = salvaged(b"".join(members) + b"tail")
    assert [r.get("record_id") for r in rows] == [
        "urn:page:0", None, "urn:page:2", None, "urn:page:4", "urn:page:5", None]
    gaps = [(r["offset"], r["length"]) for r in rows if "gap" in r]
    assert gaps == [(start, len(members[1])), (sum(map(len, members[:3])), 33),
                    (sum(map(len, members)), 4)]
    assert sum(r["length"] for r in rows) == len(b"".join(members)) + 4


def test_salvage_notices_a_changed_payload_and_a_cut_file():
    changed = record(1, b"x" * 500).replace(b"xxxx", b"xxyx", 1)
    assert [r.get("gap") for r in salvaged(changed + record(2, b"ok"))] == ["payload digest", None]
    cut = gzip.compress(record(3, b"z" * 500))[:-9]
    assert [r["gap"] for r in salvaged(cut)] == ["gzip"]
    assert salvaged(b"") == []


def test_one_bad_record_leaves_the_others_of_its_member():
    records = [record(i, b"payload %d" % i) for i in range(5)]
    records[2] = records[2].replace(b"payload 2", b"paYload 2")  # made-up damage
    member, after = gzip.compress(b"".join(records)), gzip.compress(record(9, b"next"))
    rows = salvaged(member + after)
    assert [r.get("record_id", r.get("gap")) for r in rows] == [
        "urn:page:0", "urn:page:1", "payload digest", "urn:page:3", "urn:page:4", "urn:page:9"]
    assert {(r["offset"], r["length"]) for r in rows[:5]} == {(0, len(member))}


@pytest.mark.parametrize("overwrite", [False, True])
def test_a_broken_member_gives_the_records_before_the_damage(overwrite):
    pages = [random.Random(i).randbytes(3000) for i in range(6)]
    member = gzip.compress(b"".join(record(i, page) for i, page in enumerate(pages)))
    half = len(member) // 2 + 500
    # Made-up damage: the member breaks off within the fourth record or goes on as noise.
    broken = member[:half] + (b"\xff" * 2000 if overwrite else b"")
    rows = salvaged(broken + gzip.compress(record(9, b"next")))
    assert [r.get("record_id", r.get("gap")) for r in rows] == [
        "urn:page:0", "urn:page:1", "urn:page:2", "gzip", "urn:page:9"]
    assert [r["payload"] for r in rows[:3]] == pages[:3]
    assert rows[3]["offset"] == rows[0]["length"]
    assert rows[3]["offset"] + rows[3]["length"] == len(broken)


def test_a_member_larger_than_the_memory_it_may_use(tmp_path):
    """One gzip member of 200 MB is read while holding a few records."""
    path = tmp_path / "large.warc.gz"
    count, noise = 200, random.Random(5).randbytes(1 << 14)
    with gzip.open(path, "wb", compresslevel=1) as out:
        for i in range(count):
            data = record(i, b"%d " % i + noise * 64)
            out.write(data if i != 50 else data[:900] + b"?" + data[901:])  # made-up damage
    tracemalloc.start()
    with pafs.LocalFileSystem().open_input_file(str(path)) as handle:
        ids = [r.get("record_id", r.get("gap")) for r in warc.salvage(warc._Source(handle))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids == ["payload digest" if i == 50 else f"urn:page:{i}" for i in range(count)]
    assert peak < 30 << 20


def test_long_records_end_where_the_next_one_begins():
    """Records that unpack to several blocks, each followed by another member."""
    pages = [random.Random(i).randbytes(size).hex().encode()
             for i, size in enumerate((150_000, 10, 160_000, warc.SMALL_MEMBER, 10))]
    members = [gzip.compress(record(i, page)) for i, page in enumerate(pages)]
    rows = list(islice(warc.salvage(warc._Source(data=b"".join(members))), 10))
    assert [r.get("payload", r.get("gap")) == page for r, page in zip(rows, pages)] == [True] * 5
    assert [r["length"] for r in rows] == [len(m) for m in members]


def test_a_large_broken_member_gives_the_records_before_the_damage(monkeypatch):
    monkeypatch.setattr(warc, "SMALL_MEMBER", 1000)
    test_a_broken_member_gives_the_records_before_the_damage(False)
    test_a_broken_member_gives_the_records_before_the_damage(True)
    test_one_bad_record_leaves_the_others_of_its_member()
    test_salvage_continues_after_damage(gzip.compress)


def test_archives_give_back_every_page(spark, tmp_path):
    long = "é" * 60
    pages = [(3, "http://a/", long), (1, None, long), (2, "http://b/\r\nX: 1", "short"),
             (4, "http://c/", "short"), (5, "http://d/", None), (6, "http://e/", ""), (7, "f", long)]
    df = spark.createDataFrame([(*p, "x") for p in pages],
                               "page_id bigint, url string, html string, digest string")
    folder = f"file://{tmp_path}/archives"
    archives = warc.write_archives(df, folder, file_bytes=300)
    rows = {r.record_id: r for r in warc.read_archives(archives, folder, with_payload=True).collect()}
    assert len(rows) == len(pages) and all(r.gap is None for r in rows.values())
    for number, _, html in pages:
        got, payload = rows[f"urn:page:{number}"], (html or "").encode()
        assert got.payload_digest == hashlib.sha256(payload).hexdigest()
        assert got.payload_bytes == len(payload)
        if html == long and number != 1:
            assert (got.record_type, got.refers_to, got.payload) == ("revisit", "urn:page:1", None)
        else:
            assert (got.record_type, got.refers_to, bytes(got.payload)) == ("response", None, payload)
    assert warc.write_archives(df.limit(0), folder).count() == 0


def test_a_start_across_two_blocks_is_found():
    data = io.BytesIO(b"?" * (warc.BLOCK - 3) + record(1, b"p")).getvalue()
    assert [r.get("record_id") for r in salvaged(data)] == [None, "urn:page:1"]


ENTRIES = "domain string, category string, listed_on date, listed boolean"


def test_intervals_merge_repeats_and_let_additions_win(spark):
    log = [("A.example.", "x", "2024-01-05", True), ("a.example", "x", "2024-02-01", True),
           ("a.example", "x", "2024-03-01", False), ("a.example", "x", "2024-03-01", True),
           ("a.example", "x", "2024-04-01", False), ("a.example", "x", "2024-05-01", False),
           ("a.example", "x", "2024-06-01", True), ("b.example", "x", "2024-01-01", False)]
    df = spark.createDataFrame([(d, c, day(on), up) for d, c, on, up in log]
                               + [(None, "x", day("2024-01-01"), True), ("c", "x", None, True)], ENTRIES)
    assert sorted(map(tuple, url_filters.validity_intervals(df).collect())) == [
        ("a.example", "x", day("2024-01-05"), day("2024-04-01")),
        ("a.example", "x", day("2024-06-01"), None)]


def test_hosts_of_urls_that_are_not_strictly_valid(spark):
    hosts = {  # made-up URLs
        "http://bad.example/a b": "bad.example", "http://bad.example/?q={x|y}^\"": "bad.example",
        "http://bad.example/100%": "bad.example", "http://my_shop.bad.example/": "my_shop.bad.example",
        "http://BÜCHER.example/": "bücher.example", " https://u:p@bad.example:80?x=/@y": "bad.example",
        "http://bad.example\\@good.example/": "bad.example", "//bad.example.#@good.example": "bad.example",
        "http://[::1]:8080/": "[::1]", "http:///path": None, "mailto:a@bad.example": None,
        "/path?u=http://bad.example/": None, "": None}
    urls = spark.createDataFrame([(url,) for url in hosts], "url string")
    assert {r.url: r.host for r in urls.select("url", url_filters.host_of(urls.url).alias("host"))
            .collect()} == hosts


def test_captures_are_judged_by_the_list_of_their_day(spark):
    entries = spark.createDataFrame([
        ("bad.example", "malware", day("2024-01-10"), True), ("bad.example", "malware", day("2024-03-10"), False),
        ("sub.bad.example", "ads", day("2024-02-01"), True), ("example", "all", day("2025-01-01"), True)], ENTRIES)
    cases = [("http://bad.example/x", "2024-01-09", None), ("http://BAD.example./x", "2024-01-10", "bad.example"),
             ("http://bad.example", "2024-03-09", "bad.example"), ("http://bad.example", "2024-03-10", None),
             ("https://a.sub.bad.example:8080/?q", "2024-02-15", "sub.bad.example"),
             ("http://a.sub.bad.example/", "2024-01-15", "bad.example"),
             ("http://notbad.example/", "2024-02-15", None), ("http://good.example/", "2025-06-01", "example"),
             (None, "2024-02-15", None), ("not a url", "2024-02-15", None), ("http://bad.example", None, None),
             ("http://bad.example", "2024-03-09", "bad.example"),
             (f"http://{'a.' * 140}bad.example/", "2024-03-09", "bad.example")]
    captures = spark.createDataFrame(
        [(i, u, d and day(d), "mine", 1, 2, "old") for i, (u, d, _) in enumerate(cases)],
        "page_id int, url string, fetched_on date, domain string, day int, _day int, category string")
    rows = {r.page_id: r for r in url_filters.filter_captures(captures, entries).collect()}
    assert [rows[i].listed_domain for i in range(len(cases))] == [c[2] for c in cases]
    assert [rows[i].blocked for i in range(len(cases))] == [c[2] is not None for c in cases]
    assert (rows[0].domain, rows[0].day, rows[0]._day, rows[0].category) == ("mine", 1, 2, None)
    assert url_filters.filter_captures(captures.limit(0), entries).count() == 0
    assert not any(r.blocked for r in url_filters.filter_captures(captures, entries.limit(0)).collect())

"""URL rules, WARC bundles and vector search against brute-force versions."""

from __future__ import annotations

import hashlib
import random

import zstandard

from hailyard.llm import url_filter, vector_search, warc_bundles


def test_url_rules_match_plain_search(spark, monkeypatch):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("a.net/", "allow"), ("a.net/", "block")]
    verdicts = dict(rules)
    urls = [
        None, "", "no scheme.com/en/", "http://EXAMPLE.com/en/1?x=/net/es/", "https://www.example.com/en/", "https://m.www.example.com/en", "x://notexample.com/en/a",
        "http://b.net/es/q#f", "http://b.net/es", "http://net/es/", "http://a.net", "http://a.net/", "http://x.a.net//es/", "http://.com/", "http://com/?a", "http://é.com/\nen/",
        "http://" + "a." * 500 + "net/" + "es/" * 500,
    ]

    def expected(url: str | None) -> tuple:
        if not url or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower() if rest[:end].isascii() else rest[:end], rest[end:].split("?")[0].split("#")[0]
        fits = [r for r in verdicts if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        best = max(fits, key=len, default=None)
        return host, path, best, verdicts[best] if best else "allow"

    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, host string")
    for rules_per_pass in (1000, 2):
        monkeypatch.setattr(url_filter, "RULES_PER_PASS", rules_per_pass)
        found = url_filter.judged_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
        assert {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {i: expected(u) for i, u in enumerate(urls)}
        assert {r.row.host for r in found} == {"mine"}
    assert url_filter.judged_urls(pages.limit(0), spark.createDataFrame(rules, "rule string, verdict string")).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    keys = [(f"key{i}", i % 3 == 0) for i in range(3000)]
    universe = spark.createDataFrame(keys, "key string, listed boolean")
    cascade = url_filter.Cascade(universe, "test")
    assert len(cascade.levels) > 1  # false positives of the first filter needed a second
    judged = cascade.loaded(universe)
    assert judged.where(cascade.lists(judged["key"]) != judged["listed"]).count() == 0


def test_filters_stay_as_small_as_the_rules(spark):
    universe = spark.range(200_000).selectExpr("CAST(id AS STRING) AS key", "id < 20 AS listed")
    cascade = url_filter.Cascade(universe, "few")
    assert all(bits <= 20 * 24 + 64 for _, bits, _ in cascade.levels)
    judged = cascade.loaded(universe)
    assert judged.where(cascade.lists(judged["key"])).count() == 20


def test_archives_round_trip(spark):
    long, other = "<p>é</p>" * 30, "<p>x</p>" * 40
    pages = [(5, "http://a/ b\r\nX: y", long), (3, None, long), (4, "u", other), (9, "u", None), (8, "u", ""), (7, "u", "short"), (6, "u", "short"), (None, "u", long), (2, "u", "a\r\n\r\nb")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(1)
    bundles = warc_bundles.page_bundles(table, frame_bytes=500).collect()
    found = {}
    for bundle in bundles:
        content = bytes(bundle.content)
        assert len(warc_bundles.seek_table(content)) > 1
        whole = b"".join(zstandard.ZstdDecompressor().decompress(content[a:b]) for a, b in warc_bundles.seek_table(content))
        assert whole.count(b"WARC/1.1") == len(bundle.records)
        for entry in bundle.records:
            record = warc_bundles.parse_record(warc_bundles.read_record(content, entry.asDict()))
            found[record["page_id"]] = record
    for page, _, html in pages:
        raw, record = (html or "").encode(), found[page]
        revisit = page == 5
        assert (record["record_type"], record["refers_to"]) == (("revisit", 3) if revisit else ("response", None))
        assert record["payload"] == (b"" if revisit else raw)
        assert (record["payload_bytes"], record["payload_digest"]) == (len(raw), hashlib.sha256(raw).hexdigest())
    read = warc_bundles.bundle_records(warc_bundles.page_bundles(table)).collect()
    assert {r.page_id: r.payload_digest for r in read} == {i: r["payload_digest"] for i, r in found.items()}
    assert warc_bundles.bundle_records(warc_bundles.page_bundles(table.limit(0))).count() == 0


def test_vector_search_is_exact(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 150)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    pick = random.Random(2)
    rows = [(i, [pick.randint(-9, 9) for _ in range(5)]) for i in range(400)] + [(i, [1, 1, 1, 1, 1]) for i in range(400, 700)]
    odd = [(1000, None), (1001, [1, None, 2]), (None, [9, 9, 9, 9, 9]), (1002, [3]), (1003, [])]
    queries = [r for r in rows if r[0] % 20 == 0] + [(1002, [3])]
    found = vector_search.nearest_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, vector array<long>"), spark.createDataFrame(queries, "vec_id long, vector array<long>"), 7
    )
    expected = []
    usable = rows + [(1002, [3]), (1003, [])]
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)[:7]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    few = spark.createDataFrame(rows[:3], "vec_id long, vector array<long>")
    assert vector_search.nearest_vectors(few, few, 7).count() == 6
    assert vector_search.nearest_vectors(few.limit(0), few, 7).count() == 0


def test_vector_search_of_repeated_rows_and_large_values(spark):
    rows = [(i, [i % 7 - 3, 40_000 * (i % 5 - 2)]) for i in range(60)] + [(7, [5, 5]), (7, [5, 5]), (90, [1 << 31, 1 << 31]), (91, [-(1 << 62), 3]), (92, [1 << 62, (1 << 53) + 1])]
    queries = [rows[3], rows[3], *rows[-4:]]
    schema = "vec_id long, vector array<long>"
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, schema), spark.createDataFrame(queries, schema), 6)
    expected = []
    for q, a in queries:
        scores = sorted((-max(-(1 << 63), min((1 << 63) - 1, sum(x * y for x, y in zip(a, b)))), i) for i, b in rows if i != q)[:6]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_queries_skip_regions_out_of_reach(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 50)
    pick = random.Random(5)
    centres = [[900 if i == c else 0 for i in range(8)] for c in range(8)]
    rows = [(i, [x + pick.randint(-9, 9) for x in centres[i % 8]]) for i in range(800)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").selectExpr("vec_id AS number", "*")
    shards = vector_search._Shards(vectors, 8)
    asked = vectors.selectExpr("*", "500000L AS least", "-1L AS own")
    assert shards.first[-1] >= 16
    assert shards.within_reach(asked).count() <= 800 * shards.first[-1] / 4

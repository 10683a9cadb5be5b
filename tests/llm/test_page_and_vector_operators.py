"""Web page and embedding operators against plain Python or NumPy versions, with odd rows."""

from __future__ import annotations

import io
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import warc
from tessera.llm.grid_join import grid_blocks, near_blocks, near_duplicate_vectors
from tessera.llm.multi_index import nearest_vectors
from tessera.llm.queries import SITE_RULES
from tessera.llm.url_rules import ALLOW, BLOCK, PatternRule, RuleIndex, common_rules, judge_urls, parse_rules
from tessera.operators.components import connected_components
from tessera.session import new_work_path


def test_archives_give_back_every_page(spark):
    # Pages made up for this test.
    html = ["<html>é</html>", "<html>é</html>", None, "", "x" * 300_000, "a\r\n\r\nb", "<html>é</html>"]
    urls = ["http://a.org/", None, "", "http://b c/\r\nX: y", "http://é.org", "u", "v"]
    rows = [(n * 7 % 11, url, page) for n, (url, page) in enumerate(zip(urls, html, strict=True))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = {row.page_id: row for row in warc.archived_pages(spark, pages.withColumn("sha1", F.lit(1)), new_work_path(spark, "test-warc")).collect()}
    first = defaultdict(lambda: 99)
    for page_id, _, page in rows:
        first[page or ""] = min(first[page or ""], page_id)
    assert len(found) == len(rows)
    for page_id, _, page in rows:
        payload, row = (page or "").encode(), found[page_id]
        original = first[page or ""]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert (row.record_type, row.refers_to) == (("response", None) if original == page_id else ("revisit", original))


def test_an_archive_keeps_whole_payloads_and_starts_with_its_dictionary():
    pages = [{"page_id": n, "url": f"http://a.org/{n}", "html": f"<p>{n}</p>" * 500, "digest": "D", "refers_to": None} for n in range(50)]
    records = [warc.record(page, "2024-01-01T00:00:00Z") for page in pages]
    file = io.BytesIO()
    assert warc.write_archive(file, iter(records), warc.build_dictionary(records)) == 50
    assert file.getvalue()[:4] == b"\x5d\x2a\x4d\x18"
    file.seek(0)
    assert list(warc.read_archive(file, chunk=100)) == records


URLS = {
    "https://EXAMPLE.org/es/1?x#y": ("example.org", "/es/1", "example.org/es/", BLOCK),
    "http://www.example.org/en/12": ("www.example.org", "/en/12", "example.org/en/1", BLOCK),
    "http://www.example.org/en/2": ("www.example.org", "/en/2", "org/", ALLOW),
    "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", ALLOW),
    "http://a.com/de/": ("a.com", "/de/", "com/de/", BLOCK),
    "http://a.com/DE/": ("a.com", "/DE/", None, ALLOW),
    "http://a.com/x/ads/1": ("a.com", "/x/ads/1", None, BLOCK),
    "http://a.org/x/ads/1": ("a.org", "/x/ads/1", "org/", ALLOW),
    "http://a.net/download/tool.exe": ("a.net", "/download/tool.exe", None, BLOCK),
    "http://a.org": ("a.org", "", None, ALLOW),
    "http://a.org?/org/": ("a.org", "", None, ALLOW),
    "http://x?http://a.com/de/": ("x", "", None, ALLOW),
    "a.org/x": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def test_the_longest_site_rule_decides_and_patterns_judge_the_rest(spark):
    pages = spark.createDataFrame([(url, "mine") for url in URLS], "url string, verdict string")
    rows = judge_urls(pages, SITE_RULES + common_rules()).collect()
    assert {row.url: (row.host, row.path, row.rule, row.verdict) for row in rows} == URLS


def test_rules_without_a_whole_token_still_apply(spark):
    pages = spark.createDataFrame([("http://a/secrets",), ("http://a/b",)], "url string")
    rows = judge_urls(pages, (PatternRule(BLOCK, "cret"),)).collect()
    assert {row.url: row.verdict for row in rows} == {"http://a/secrets": BLOCK, "http://a/b": ALLOW}


def test_rule_lists_know_anchors_separators_and_exceptions():
    lines = ["! ads", "[heading]", "", "||ad.net^", "|start.", "/end|", "/login^", "@@/login^help", "a.com##.box", "||b.com^$third-party", "||"]
    rules = parse_rules([*lines, "/login^"])
    assert [rule.pattern for rule in rules] == ["||ad.net^", "|start.", "/end|", "/login^", "/login^help"]
    blocked = ["ad.net", "x.ad.net/", "AD.net:80/a", "start.org", "a/end", "a/login", "a/LOGIN?x", "a/login/é"]
    allowed = ["bad.net", "ad.net.org/", "a/ad.net", "a.start.org", "a/end/", "a/login-x", "a/login_x", "a/login?help", ""]
    index = RuleIndex(rules, {})
    assert {address: index.judge(address) for address in blocked} == dict.fromkeys(blocked, (None, BLOCK))
    assert {address: index.judge(address) for address in allowed} == dict.fromkeys(allowed, (None, ALLOW))


def test_the_index_finds_what_running_every_rule_finds():
    random = Random(4)
    parts = ["ad", "Ads", "x1", "é", "\u212a", ".", "/", "-", "_", "?", "ad.net", "\n"]
    signs = [*parts, "*", "^"]

    def drawn(pool: list[str], most: int) -> str:
        return "".join(random.choices(pool, k=random.randint(1, most)))

    lines = [random.choice(["", "", "|", "||", "@@", "@@||"]) + drawn(signs, 4) + random.choice(["", "", "|"]) for _ in range(400)]
    rules = parse_rules(lines)
    verdicts = set()
    for size in (10, 100, len(rules)):
        chosen = tuple(random.sample(rules, size))
        index = RuleIndex(chosen, {"ad": 9, "net": 2})
        for _ in range(500):
            address = drawn(parts, 7)
            fitting = {rule.verdict for rule in chosen if rule.expression().match(address)}
            assert index.judge(address) == (None, BLOCK if fitting == {BLOCK} else ALLOW), address
            verdicts.add(fitting == {BLOCK})
    assert verdicts == {True, False}


def test_addresses_of_no_pages_keep_the_columns_of_the_caller(spark):
    pages = spark.createDataFrame([], "url string, judged_0 int, Judged_1 int, host int")
    judged = judge_urls(pages, common_rules())
    assert judged.columns == ["url", "judged_0", "Judged_1", "host", "path", "rule", "verdict"]
    assert judged.count() == 0


def embedding_rows(count: int, seed: int) -> list[tuple[int, list | None]]:
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(count, 16))
    points[count // 2 : count // 2 + 60] = points[0] + rng.normal(size=(60, 16)) * 0.05
    points[-20:] = points[1]
    rows = [(n, vector.tolist()) for n, vector in enumerate(points)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0]]
    return rows + [(count + n, vector) for n, vector in enumerate(odd)]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = embedding_rows(1500, 1)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    return frame.withColumn("copies", F.lit("mine")).cache(), np.array([vector for _, vector in rows[:1500]])


def test_links_and_components_equal_brute_force(vectors):
    frame, points = vectors
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    component = np.arange(len(points))
    for _ in range(50):
        component = np.minimum(component, np.where(linked, component, len(points)).min(axis=1))
    rows = {row.vec_id: row for row in near_duplicate_vectors(frame).collect()}
    assert len(rows) == len(points) + 7
    for n in range(len(points)):
        assert (rows[n].n_links, rows[n].component_id) == (linked[n].sum(), component[n])
        assert rows[n].kept == (component[n] == n)
    assert all((rows[n].n_links, rows[n].component_id, rows[n].kept) == (0, n, True) for n in range(1500, 1507))


def test_blocks_are_paired_without_copying_them(spark):
    rng = np.random.default_rng(3)
    rows = [(n, 1, vector.tolist()) for n, vector in enumerate(rng.normal(size=(5000, 8)))]
    vectors = spark.createDataFrame(rows, "vec_id long, copies long, vector array<double>")
    blocks = grid_blocks(vectors, epsilon=2.0, sampled=100)
    pairs = near_blocks(blocks, epsilon=2.0)
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()
    count = blocks.count()
    assert count >= 5 and pairs.select("block_a", "block_b").distinct().count() == pairs.count() == count * (count + 1) // 2


def test_nearest_neighbours_reach_the_promised_recall(vectors):
    frame, points = vectors
    rows = nearest_vectors(frame, F.col("vec_id") % 10 == 0).collect()
    found = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["rank"]):
        assert row.score == pytest.approx(np.linalg.norm(points[row.query_id] - points[row.vec_id]), abs=1e-12)
        found[row.query_id].append((row.score, row.vec_id))
    hits = 0
    for query in range(0, 1500, 10):
        distances = np.linalg.norm(points - points[query], axis=1)
        exact = sorted((distance, n) for n, distance in enumerate(distances) if n != query)[:10]
        assert found[query] == sorted(found[query]) and len(found[query]) == 10
        hits += len({n for _, n in exact} & {n for _, n in found[query]})
    assert hits >= 0.9 * 1500


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    empty = spark.createDataFrame([], schema)
    assert nearest_vectors(empty, F.lit(True)).count() == 0
    assert near_duplicate_vectors(empty).count() == 0
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], schema)
    assert sorted((row.query_id, row.vec_id) for row in nearest_vectors(two, F.lit(True)).collect()) == [(1, 2), (2, 1)]
    assert near_duplicate_vectors(two).where("n_links > 0").count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(7, n) for n in range(8, 40)] + [(3, 3), (None, 4)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.component for row in rows} == {n: 100 for n in range(100, 161)} | {n: 7 for n in range(7, 40)}


@pytest.mark.parametrize("size", [2, 3, 12, 15, 20])
def test_small_tables_give_every_neighbour_due(spark, size):
    points = np.random.default_rng(size).normal(size=(size, 8)).astype("float32").astype("float64")
    rows = [(at, point.tolist()) for at, point in enumerate(points)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {(row.query_id, row.rank): row.vec_id for row in nearest_vectors(frame, F.lit(True)).collect()}
    distances = np.sqrt(((points[:, None] - points) ** 2).sum(2))
    np.fill_diagonal(distances, np.inf)
    order = distances.argsort(axis=1)[:, : min(10, size - 1)]
    assert found == {(query, rank): near for query, row in enumerate(order.tolist()) for rank, near in enumerate(row, 1)}

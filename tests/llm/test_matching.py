"""Near duplicates, benchmark leaks, neighbours, URL rules and shards against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from streakwise.llm import decontaminate, near_duplicates, neighbours, shards, url_rules
from streakwise.llm.components import connected_components
from streakwise.llm.text import mix

WORDS = [a + b for a in "bcdfghklmnprst" for b in ("an", "el", "or", "ist", "umo", "ek", "ill")]


def prose(rng: random.Random, count: int) -> list[str]:
    return rng.choices(WORDS, k=count)


def jaccard(one: str, other: str) -> float:
    a, b = ({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (one.split(), other.split()))
    return len(a & b) / len(a | b)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    a, b = np.arange(300, dtype=np.uint64), np.arange(60, 360, dtype=np.uint64)
    weights = rng.uniform(0.1, 4, 600)
    x, y = dict(zip(a.tolist(), weights[:300], strict=True)), dict(zip(b.tolist(), weights[300:], strict=True))
    both = x.keys() | y.keys()
    true = sum(min(x.get(i, 0), y.get(i, 0)) for i in both) / sum(max(x.get(i, 0), y.get(i, 0)) for i in both)
    one, other = near_duplicates.dart_signatures(mix(np.concatenate([a, b])), np.array([0, 300, 600]), 4000, weights)
    assert abs((one == other).mean() - true) < 0.04


def test_groups_equal_brute_force(spark):
    rng = random.Random(8)
    base = [prose(rng, 120) for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for b in base[:6]:
        for _ in range(30):  # copies with a few words replaced, around the threshold
            words = list(b)
            for i in rng.sample(range(120), rng.randint(0, 4)):
                words[i] = rng.choice(WORDS)
            texts.append(" ".join(words))
    ids = list(range(len(texts)))
    parent = dict(zip(ids, ids, strict=True))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in ids:
        for j in range(i):
            if jaccard(texts[i], texts[j]) >= 0.8:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    df = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in near_duplicates.duplicate_groups(df).collect()}
    assert found == {i: root(i) for i in ids}


def test_tiles_find_links_of_other_components_only():
    runs = [np.arange(10), np.arange(10), np.arange(1, 11), np.arange(50, 60)]
    a, b = near_duplicates.links_between(np.array([1, 2, 3, 4]), np.array([1, 1, 3, 4]), np.zeros(4), runs, 0.8)
    assert sorted(zip(a.tolist(), b.tolist(), strict=True)) == [(1, 3), (2, 3)]


def test_one_foreign_document_among_many_copies_costs_linear_work(spark):
    def dealt(copies: int) -> list:
        rows = [(1, n, 0 if n < copies else n, copies + 1, (copies, 0)) for n in range(copies + 1)]
        names = "bucket long, node long, component long, members long, largest struct<count: long, component: long>"
        return near_duplicates._tiles(spark.createDataFrame(rows, names)).collect()

    for copies in (2_000, 4_000):
        assert len(dealt(copies)) < 1.01 * copies + 3


def test_tiles_hold_each_pair_of_different_components_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_NODES", 5)
    component = {n: 0 if n < 23 else n % 7 + 1 for n in range(50)}
    rows = [(1, n, c, 50, (23, 0)) for n, c in component.items()]
    names = "bucket long, node long, component long, members long, largest struct<count: long, component: long>"
    tiles: dict[tuple, list] = {}
    for r in near_duplicates._tiles(spark.createDataFrame(rows, names)).collect():
        tiles.setdefault((r.x, r.y), []).append((r.node, r.part))
    met = [
        (a, b) for (x, y), held in tiles.items() for a, i in held for b, j in held
        if a < b and component[a] != component[b] and (x == y or i != j)
    ]
    wanted = {(a, b) for a in component for b in component if a < b and component[a] != component[b]}
    assert len(met) == len(wanted) and set(met) == wanted


def test_groups_are_whole_when_buckets_need_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_NODES", 3)
    test_groups_equal_brute_force(spark)


def test_duplicates_with_odd_rows(spark):
    same = " ".join(prose(random.Random(1), 60))
    rows = [(1, same, "x"), (2, same.upper(), "x"), (2, same.upper(), "x"), (None, same, "y"), (5, None, "z"), (6, None, "z"),
            (7, "", None), (8, "", None), (9, "!", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = near_duplicates.without_duplicates(df)
    assert kept.columns == df.columns
    left = sorted((r.doc_id or 0 for r in kept.collect()))
    assert len([i for i in left if i in (0, 1, 2)]) == 1
    assert left[1:] == [5, 6, 7, 9]
    assert near_duplicates.duplicate_groups(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    more = spark.createDataFrame([(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges.union(more)).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), 100: 100, 101: 100}


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(3)
    items = [(i, f"{' '.join(prose(rng, 30))}. {' '.join(prose(rng, 6))}.") for i in range(60)]
    table = spark.createDataFrame([*items, (90, None), (91, "an el")], "item_id long, text string")
    docs, wanted = [(1000, None), (1001, "")], {1000: [], 1001: []}
    for i in range(80):
        held = sorted(rng.sample(range(60), rng.choice([0, 0, 1, 2])))
        parts = [" ".join(prose(rng, rng.randint(0, 400)))]
        for h in held:
            parts += [items[h][1].upper(), " ".join(prose(rng, 90))]
        docs.append((i, " ".join(parts)))
        wanted[i] = held
    df = spark.createDataFrame(docs, "doc_id long, text string")
    for chars in (decontaminate.INDEX_CHARS, 2000):  # one index, and several
        indexes = decontaminate.item_indexes(table, index_chars=chars)
        found = {r.doc_id: r.leaked_items for r in decontaminate.contamination(df, indexes).collect()}
        assert found == wanted


def test_short_items_are_found_word_for_word():
    chinese, thai = "中华人民共和国的首都是哪座城市", "เมืองหลวงของประเทศไทยคือเมืองใด"
    items = [chinese + "?", thai, "Photosynthesis requires chlorophyll. Always!", "an el", "首都"]
    index = decontaminate.build_index(list(range(5)), items, [None] * 5)
    texts = [f"an el. 首都: {chinese}。", f"({thai})", "photosynthesis requires chlorophyll always", "chlorophyll always requires photosynthesis"]
    assert decontaminate.leaked_items(texts, index) == [[0], [1], [2], []]


def test_block_bounds_are_never_below_scores():
    rng = random.Random(6)
    index = decontaminate.build_index(list(range(200)), [" ".join(prose(rng, 25)) for _ in range(200)], [None] * 200)
    for term in range(len(index.terms)):
        at = slice(index.starts[term], index.starts[term + 1])
        assert (index.highest[term][index.block_of[index.items[at]]] >= index.weights[at]).all()


def brute_neighbours(vectors: dict[int, list[float]], query: int, k: int) -> list[tuple[int, float]]:
    far = [(math.dist(vectors[query], v), i) for i, v in vectors.items() if i != query]
    return [(i, d) for d, i in sorted(far)[:k]]


def test_neighbours_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    vectors = {i: (centres[i % 20] + 0.3 * rng.normal(size=16)).tolist() for i in range(3000)}
    vectors |= {i: vectors[5] for i in range(3000, 3400)}  # many copies of one vector
    bad = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    df = spark.createDataFrame([*vectors.items(), *bad], "vec_id long, embedding array<double>").repartition(5)
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 100 == 0).toPandas().sort_values(["query_id", "rank"])
    hits = total = 0
    for query, own in found.groupby("query_id"):
        true = brute_neighbours(vectors, query, 10)
        assert own["rank"].tolist() == list(range(1, 11))
        hits += len({i for i, _ in true} & set(own["vec_id"]))
        total += 10
        for i, score in zip(own["vec_id"], own["score"], strict=True):
            assert score == pytest.approx(math.dist(vectors[query], vectors[i]), abs=1e-12)
    assert total == 340 and hits / total >= 0.9
    few = neighbours.nearest_neighbours(df.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert [(r.vec_id) for r in sorted(few, key=lambda r: r.rank)] == [i for i, _ in brute_neighbours({i: vectors[i] for i in range(4)}, 0, 10)]
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_neighbours_of_lone_vectors_among_near_copies(spark):
    rng = np.random.default_rng(4)
    copies = np.repeat(rng.normal(size=(6, 32)), 600, axis=0) + 0.2 * rng.normal(size=(3600, 32))
    every = np.concatenate([copies, rng.normal(size=(2400, 32))])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(every)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        far = np.linalg.norm(every - every[query], axis=1)
        far[query] = np.inf
        hits += len(set(np.argsort(far)[:10]) & set(own["vec_id"]))
    assert hits / 3000 >= 0.93


def test_neighbours_are_compared_with_every_row_where_hashing_is_too_weak(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "WANTED_RECALL", 1.1)
    vectors = {i: v.tolist() for i, v in enumerate(np.random.default_rng(5).normal(size=(400, 16)))}
    assert neighbours.tune(np.array(list(vectors.values())), 10) is None
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") == 7).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [i for i, _ in brute_neighbours(vectors, 7, 10)]


def test_url_parts_given_rules_and_mined_rules(spark):
    urls = ["http://WWW.Example.com/en/1?x=1", "https://a.net/es/#top", "ftp://b.example.com/en/", "none", None,
            "x://spam.org?q", "http://host.org/a://b/c"]
    labelled = [(f"http://h{i % 7}.org/{'casino' if i % 3 == 0 else 'news'}/{i}", i % 3 == 0) for i in range(90)]
    train = spark.createDataFrame(labelled, "url string, bad boolean")
    index = url_rules.rule_index(url_rules.mine_rules(train, "url", F.col("bad"), min_support=0.05))
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*urls, "http://new.org/casino/5"])], "page_id int, url string, host string")
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(df, index, rules).collect()}
    assert out == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 1: ("a.net", "/es/", "net/es/", "block"),
        2: ("b.example.com", "/en/", "example.com/en/", "block"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("spam.org", "", None, "allow"), 6: ("host.org", "/a://b/c", None, "allow"), 7: ("new.org", "/casino/5", None, "block"),
    }


def test_rules_are_mined_from_all_tokens_of_long_urls(spark):
    title = "/".join(f"{a}{b}" for a in "abcde" for b in "vwxyz")  # 25 words that all pages share
    labelled = [(f"http://h.org/{title}/{'casino' if i % 3 == 0 else 'news'}/{i}", i % 3 == 0) for i in range(90)]
    train = spark.createDataFrame(labelled, "url string, bad boolean")
    rules = url_rules.mine_rules(train, "url", F.col("bad"), min_support=0.05).collect()
    assert {(r.confidence, round(r.support, 3)) for r in rules} == {(1.0, 0.333)}
    assert [["path:casino"]] in [r.tokens for r in rules] and all(["path:casino"] in r.tokens for r in rules)
    index = url_rules.rule_index(spark.createDataFrame(rules))
    df = spark.createDataFrame([("http://new.org/casino",), (f"http://h.org/{title}/news",)], "url string")
    assert {r.url[-6:]: r.verdict for r in url_rules.judge_urls(df, index, []).collect()} == {"casino": "block", "z/news": "allow"}


def test_labels_that_have_nothing_to_do_with_urls_give_no_rules(spark):
    """Random labels with one planted pattern: only rules that hold it are mined."""
    rng = random.Random(12)
    labelled = [(f"http://h{rng.randint(0, 30)}.org/{rng.choice('abcdef')}/{rng.choice('uvwxyz')}?p{rng.randint(0, 9)}=1", rng.random() < 0.4)
                for _ in range(4000)]
    train = spark.createDataFrame(labelled, "url string, bad boolean")
    assert url_rules.mine_rules(train, "url", F.col("bad")).count() == 0
    planted = spark.createDataFrame([(f"http://h{i % 31}.org/win/{i % 7}", True) for i in range(60)], train.schema)
    rules = url_rules.mine_rules(train.union(planted), "url", F.col("bad")).collect()
    assert rules and all(["path:win"] in r.tokens for r in rules)
    assert url_rules.mine_rules(train.limit(0), "url", F.col("bad")).count() == 0


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(20)]
    owners = np.array(shards.slot_owners(names, 10_007))
    counts = np.bincount(owners)
    assert counts.max() - counts.min() <= 1
    fewer = np.array(shards.slot_owners(names[:-1], 10_007))
    moved = (owners != fewer) & (owners != 19)
    assert moved.mean() < 0.1
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, shard string")
    rows = shards.assign_shards(df, names).collect()
    assert len(rows) == 3 and rows[0].shard == rows[1].shard and {r.shard for r in rows} <= set(names)

import random
import re
from collections import Counter
from math import floor, log

import pytest

from shelfspark.llm import centroids, term_scan

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def means_by_hand(vectors: list[tuple[int, ...]], seeds: list[list[int]], rounds: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((apart(v, c), i) for i, c in enumerate(seeds))
    for _ in range(rounds):
        at = [nearest(v)[1] for v in vectors]
        own = [[v for v, a in zip(vectors, at) if a == i] for i in range(len(seeds))]
        seeds = [[sum(x) // len(o) for x in zip(*o)] if o else s for o, s in zip(own, seeds)]
    return [nearest(v)[::-1] for v in vectors], seeds


def test_clusters_equal_means_computed_by_hand(spark):
    rng = random.Random(1)
    vectors = [tuple(rng.randint(-900, 900) for _ in range(5)) for _ in range(200)]
    vectors += vectors[:20]
    # Two equal seeds (a tie, and an empty cluster) and one that no vector is near to.
    seeds = [list(vectors[0]), list(vectors[0]), list(vectors[3]), [10**6] * 5]
    rows = [(i, list(v), "x") for i, v in enumerate(vectors)] + [(900, None, "x"), (901, [1, 2], "x"), (902, [1, None, 3, 4, 5], "x")]
    table = spark.createDataFrame(rows, "name long, parts array<int>, cluster string").repartition(3)
    for rounds in (0, 1, 9):
        expected, moved = means_by_hand(vectors, seeds, rounds)
        got = sorted(centroids.cluster(table, seeds, rounds, "name", "parts").collect())
        assert [(r.cluster, r.distance) for r in got] == expected and [r.name for r in got] == list(range(220))
        assert all(r.centroid == moved[r.cluster] for r in got)


def test_clusters_of_nothing(spark):
    none = spark.createDataFrame([], "id long, v array<int>")
    assert centroids.cluster(none, [], 5, "id", "v").count() == 0 == centroids.cluster(none, [[1, 2]], 5, "id", "v").count()
    with pytest.raises(Exception, match="beyond"):
        centroids.cluster(spark.createDataFrame([(1, [1 << 40])], "id long, v array<long>"), [[1]], 1, "id", "v")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked_by_hand(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(i, terms(t)) for i, t in docs]
    size, total = sum(bool(h) for _, h in held), sum(sum(h.values()) for _, h in held)
    found = []
    for item, text in items:
        scores = []
        for i, own in held:
            score = 0
            for term, times in terms(text).items():
                if term in own:
                    rarity = floor(1000 * log((2 * size + 2) / (2 * sum(term in h for _, h in held) + 1)))
                    score += times * rarity * (10**9 * own[term] // (1000 * own[term] + 8 * (25 + 75 * sum(own.values()) * size // total)))
            if score > 0:
                scores.append((-score, i is not None, i))
        found += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def test_ranking_equals_brute_force(spark, docs, no_docs, texts, monkeypatch):
    rows = [*texts.items(), (None, texts[3]), (7, texts[7])]
    table = docs.unionByName(spark.createDataFrame([(None, texts[3]), (7, texts[7])], "doc_id long, text string"), allowMissingColumns=True)
    items = [(1, texts[4]), (2, f"{texts[5]} {texts[5]} {texts[9]}"), (3, "Cödé ÜNÏ a\x1cb"), (4, "nowhere"), (5, None), (6, "., "), (None, texts[3])]
    expected = ranked_by_hand(rows, items, 4)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")  # an item given twice counts once
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    for chars, together in ((4_000_000, 2_000_000), (900, 50)):  # also in several passes and small blocks
        monkeypatch.setattr(term_scan, "_ITEM_CHARS", chars)
        monkeypatch.setattr(term_scan, "_TOGETHER", together)
        got = term_scan.rank_documents(table, asked, 4).collect()
        assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)
    assert term_scan.rank_documents(no_docs, asked, 4).count() == 0 == term_scan.rank_documents(table, asked.limit(0), 4).count()

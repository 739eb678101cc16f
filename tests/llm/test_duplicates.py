import re

import numpy as np
from pyspark.sql import functions as F

from shelfspark.llm import fingerprints, line_dedup, minhash, near_copies, set_join
from shelfspark.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str | None, n: int) -> set:
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def smallest_linked(sets: dict[int, set], percent: int) -> dict[int, int]:
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_near_duplicates_equal_brute_force(docs, no_docs, texts):
    for module, n, percent in ((set_join, 4, 85), (set_join, 1, 60), (minhash, 4, 80), (minhash, 2, 70)):
        sets = {i: shingle_set(t, n) for i, t in texts.items()}
        got = {r.doc_id: r for r in module.near_duplicates(docs, n, percent).collect()}
        assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
        assert {i: r.component_id for i, r in got.items()} == smallest_linked(sets, percent)
        assert module.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_later_passages_go_and_short_ones_stay(spark, no_docs):
    long, other = " ".join(f"w{i}" for i in range(51)), " ".join(f"v{i}" for i in range(60))
    parts = [f"{p} " * 20 for p in "abc"]  # together over 50 words, each alone below
    rows = [(1, f"intro\n{long}\nend"), (2, f"{long}\nown words\n\n{parts[0]}\n{parts[1]}\n{parts[2]}"),
            (3, f"x\n{parts[0]}\n{parts[1]}\n{parts[2]}\ny\n{parts[0]}\n{parts[1]}"), (4, None), (5, ""), (6, long), (7, f"{other}\n{other}"), (8, "own words"), (8, "own words")]
    got = line_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").withColumn("version", F.lit(1)))
    assert got.columns == ["doc_id", "text", "version", "removed_runs"]
    left = sorted((r.doc_id, r.text) for r in got.collect() if r.text is not None)
    assert left == [(1, rows[0][1]), (2, "own words\n\n" + "\n".join(parts)), (3, f"x\ny\n{parts[0]}\n{parts[1]}"), (5, ""), (6, ""),
                    (7, other), (8, "own words"), (8, "own words")]
    assert line_dedup.drop_repeated_passages(no_docs).count() == 0


def test_short_ends_of_repeated_passages_go_too(spark):
    long, short, lead = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("w", 100), ("v", 40), ("u", 10)))
    rows = [(1, f"{long}\nx"), (2, f"{lead}\n{long}\n\n{short}\ny"), (3, f"{lead}\n{long}\n\n{short}\nz"), (4, f"{short}\n{lead}")]
    got = line_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: f"{lead}\n\n{short}\ny", 3: "z", 4: rows[3][1]}


def test_equal_lines_in_a_row_are_no_repeat_of_themselves(spark):
    rows = [(1, "\n".join(["yes"] * 80)), (2, "\n".join(["ten words that stand in every line of this text"] * 13)), (3, "\n".join(["no"] * 120))]
    got = line_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = {r.doc_id: r.text for r in got}
    assert left[1] == rows[0][1] and left[2].count("\n") == 5
    assert left[3] == "\n".join(["no"] * 51)


def test_likeness_counts_common_paragraphs(spark, no_docs):
    lines = [f"line {i}" for i in range(300)]
    cases = [("", ""), (None, "a"), ("a\nb", "b\na\n\na"), ("\n".join(lines), "\n".join(lines[:250] + ["new"])), ("\n".join(lines), "x\ny"), ("a\nb\nc", "b\nc\nd")]
    rows = spark.createDataFrame(cases, "a string, b string").select("a", "b", *[
        fingerprints.digests(F.col(c)).alias(f"d{c}") for c in "ab"])
    got = rows.select("a", "b", fingerprints.likeness(F.col("da"), F.col("db")).alias("near"),
                      (fingerprints.fingerprint(F.col("da")) == fingerprints.fingerprint(F.col("db"))).alias("same")).collect()
    for r in got:
        a, b = ({x for x in (t or "").split("\n") if x} for t in (r.a, r.b))
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1)) < 1e-12 and r.same == (a == b)
    assert fingerprints.with_next(no_docs, ["text"]).count() == 0


def test_edits_in_a_long_paragraph_leave_its_other_sentences(spark):
    sentences = [f"Sentence {i} of a paragraph that is one line." for i in range(40)]
    rows = spark.createDataFrame([(" ".join(sentences), " ".join(sentences[:20] + ["Cut off."]))], "a string, b string")
    near = rows.select(fingerprints.likeness(fingerprints.digests(F.col("a")), fingerprints.digests(F.col("b")))).first()[0]
    assert abs(near - 20 / 41) < 1e-12


def test_next_row_by_descending_id(spark):
    ids = [*range(0, 9000, 3), 50_000, 10**12]
    rows = fingerprints.with_next(spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string"), ["text"]).collect()
    assert {r.doc_id: r.next.text for r in rows} == {b: f"t{a}" for a, b in zip(ids, ids[1:] + ids[:1])} | {ids[0]: f"t{ids[-1]}"}


def test_every_row_is_judged_by_its_own_text(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = spark.createDataFrame([(5, one), (5, two), (3, two + " more"), (None, one), (None, "alone"), (None, None), (7, one), (7, one)], "doc_id long, text string")
    for module in (set_join, minhash):
        got = sorted(module.near_duplicates(rows).select("component_id", "doc_id", "n_shingles").collect(), key=str)
        assert [(r.component_id, r.doc_id) for r in got] == [(3, 3), (3, 5), (5, 5), (5, 7), (5, 7), (5, None), (None, None), (None, None)]
    kept = near_copies.first_of_each_group(rows.withColumn("size", F.lit(1)), set_join.group_similar(rows))
    assert sorted(kept.collect(), key=str) == sorted([(3, two + " more", 1), (5, one, 1), (None, "alone", 1), (None, None, 1)], key=str)


def test_sketches_tell_large_sets_apart(spark):
    rng = np.random.default_rng(4)
    pool = [rng.integers(0, 1 << 63, 6000, dtype=np.uint64) for _ in range(2)]
    pairs = [(pool[0][:5000], pool[1][:5000], False), (pool[0][:3900], pool[1][:4300], False), (pool[0][:4600], pool[0][:3900], True),
             (pool[0][:5000], pool[0][300:5300], True), (pool[0][:500], pool[0][:560], True), (pool[0][:500], pool[0][:3000], False)]
    rows = [tuple((len(s), set_join.sketch(s).view(np.int64).tolist()) for s in (a, b)) for a, b, _ in pairs]
    side = "struct<n: long, sketch: array<long>>"
    told = spark.createDataFrame(rows, f"one {side}, two {side}").select(set_join.may_link("one", "two", 80).alias("may"))
    assert [r.may for r in told.collect()] == [may for _, _, may in pairs]


def test_a_frequent_passage_brings_no_unlike_sets_together(spark):
    rng, plan = np.random.default_rng(6), set_join.Plan(85)
    new = lambda n: rng.integers(0, 1 << 63, n, dtype=np.uint64)
    passage, alike = new(40), new(100)
    sets = [np.append(passage, new(60)) for _ in range(50)] + [np.append(alike[i : 95 + i], passage[:5]) for i in range(5)]
    rows = [(i, *(x.view(np.int64).tolist() for x in plan.keys(s))) for i, s in enumerate(sets)]
    found = near_copies.shared_lists(spark.createDataFrame(rows, "node long, keys array<long>, spare array<long>")).collect()
    lists = {i: {r.key for r in found if r.node == i} for i in range(55)}
    assert not any(lists[a] & lists[b] for a in range(50) for b in range(a))
    assert all(lists[a] & lists[b] for a in range(50, 55) for b in range(50, a))


def test_unlike_texts_of_a_batch_come_apart(spark):
    rng = np.random.default_rng(5)
    pool = rng.integers(-1 << 63, 1 << 63, 30_000).tolist()
    pairs = [(pool[i : i + n], pool[i + n // 3 : i + n // 3 + m]) for i, n, m in [(0, 0, 0), (5, 1, 0), (9, 40, 35), *((i, i % 90, i % 70) for i in range(900)), (0, 20_000, 9_000)]]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a array<long>, b array<long>").repartition(8)
    found = {r.i: r.apart for r in rows.select("i", fingerprints.differences(F.col("a"), F.col("b")).alias("apart")).collect()}
    assert [found[i] for i in range(len(pairs))] == [len(set(a) ^ set(b)) for a, b in pairs]


def test_fingerprints_need_no_python_in_tasks(spark):
    keys = fingerprints.digests(F.col("text"))
    found = spark.range(9).select(F.concat_ws("\n", "id", F.lit("a")).alias("text")).select(
        fingerprints.fingerprint(keys).alias("own"), fingerprints.likeness(keys, F.array(F.xxhash64(F.lit("a")))).alias("near"))
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.near for r in found.collect()} == {0.5}


def test_signatures_estimate_similarity():
    rng, bands = np.random.default_rng(3), minhash.Bands(80)
    pool = rng.integers(0, 1 << 63, (400, 50), dtype=np.uint64)
    found = bands.signatures([s for p in pool for s in (p[:40], p[10:])] + [pool[0][:0]])
    agree = (found[:-1:2] == found[1:-1:2]).mean(axis=1)
    assert abs(agree.mean() - 0.6) < 0.003
    # Less spread than as many independent hashes would have.
    assert agree.std() < 0.8 * (0.6 * 0.4 / bands.slots) ** 0.5

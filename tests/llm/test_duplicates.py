"""Duplicate searches against brute force, on rows made up for the tests."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from cumulus.llm import embeddings, leaks, repeats, set_join
from cumulus.llm.components import components
from cumulus.session import shared_dir

RNG = random.Random(6)


def text(n, letters="abcdefgh"):
    return " ".join("".join(RNG.choice(letters) for _ in range(3)) for _ in range(n))


def roots(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_long_path_and_a_hub(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_similar_documents_match_brute_force(spark):
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one TWO"), (5, "two one"), (None, "x y")]
    for _ in range(12):
        words = text(RNG.randint(20, 90)).split()
        for _ in range(12):
            copy = words[:]
            for _ in range(RNG.randint(0, 3)):
                copy[RNG.randrange(len(copy))] = text(1)
            rows.append((len(rows), " ".join(copy)))
    similarity = set_join.Similarity(words=3, percent=80)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in set_join.similar_documents(docs, similarity, block=5).collect()}

    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = {d: shingles(t) for d, t in rows if d is not None}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and similarity.holds(len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))]
    of = roots(sets, links)
    assert {d: got[d] for d in sets} == {d: (len(s), of[d]) for d, s in sets.items()}
    assert got[None] == (1, None)


def test_sets_compared_in_passes_group_alike_and_leave_only_the_result(spark, monkeypatch):
    rows = []
    for _ in range(8):
        words = text(60).split()
        for i in range(6):
            rows.append((len(rows), " ".join(words[:8 * i] + [text(1)] + words[8 * i + 1:])))
    docs = spark.createDataFrame(rows + rows[:3] + [(None, "x y"), (99, None)], "doc_id long, text string")
    folder = Path(shared_dir(spark).removeprefix("file:")) / "cumulus"
    expected = sorted(map(str, set_join.similar_documents(docs).collect()))
    before = set(folder.iterdir())
    monkeypatch.setattr(set_join, "PASS_SETS", 20)
    found = set_join.similar_documents(docs)
    assert [p.name.split("-")[0] for p in set(folder.iterdir()) - before] == ["document_groups"]
    assert sorted(map(str, found.collect())) == expected
    assert len({r.component_id for r in found.collect()}) == 10


def test_repeated_strings_match_brute_force(spark):
    parts = [text(n) for n in (10, 20, 30, 60, 90)]
    rows = [(i, "".join(RNG.choice(parts) if RNG.random() < 0.5 else text(RNG.randint(0, 40))
                        for _ in range(RNG.randint(0, 8)))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "a" * 500), (73, "a" * 99), (74, "é" * 80), (75, "é" * 80)]
    seen, expected = set(), {}
    for doc, t in rows:
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(raw[i:i + 100])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected[doc] = (len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for plan in (repeats.Repeats(), repeats.Repeats(shard_bytes=2000)):  # the second cuts shards
        got = {r[0]: (*r[1:4], bytes(r[4])) for r in repeats.without_repeats(docs, plan).collect()}
        assert got == expected


def test_texts_under_one_id_are_told_apart(spark):
    known = text(80)
    repeats_it, short_sum = known + text(20), lambda t: zlib.crc32(t.encode()) % 32768
    other = next(t for t in (f"{i} {known[::-1]}" for i in range(10 ** 7))
                 if short_sum(t) == short_sum(repeats_it))
    rows = [(1, known), (5, repeats_it), (5, other)] + [(None, text(60)) for _ in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.n_bytes, r.n_removed) for r in repeats.without_repeats(docs).collect()
                 if r.doc_id is not None)
    assert got == sorted([(len(known), 0), (len(repeats_it), len(known)), (len(other), 0)])
    assert repeats.without_repeats(docs.where("doc_id is null")).where("n_removed > 0").count() == 0


def test_texts_too_long_for_places_are_refused(monkeypatch):
    monkeypatch.setattr(repeats, "PLACE_BITS", 8)
    raw = np.zeros(300, np.uint8)
    with pytest.raises(ValueError):
        repeats.stretches(raw, np.array([0, 300]), repeats.Repeats())
    assert len(repeats.stretches(raw[:200], np.array([0, 200]), repeats.Repeats())["text"])


def test_edited_benchmark_items_are_found(spark):
    items = [text(n) for n in (12, 30, 60)]
    edited = items[1].split()
    edited[9], edited[20:21] = "changed", []
    rows = [(0, text(50) + " " + items[0].upper() + "! " + text(9)), (1, " ".join(edited)),
            (2, text(200)), (3, None), (4, ""), (5, items[2] + " " + items[1])]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short")],
                                      "item_id long, text string")
    found = leaks.with_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    got = {r.doc_id: [(k["item_id"], k["edits"]) for k in r.leaks] for r in found.collect()}
    assert got == {0: [(0, 0)], 1: [(1, 2)], 2: [], 3: [], 4: [], 5: [(1, 0), (2, 0)]}
    assert leaks.Items([0, 1, 2], pa.array(items), leaks.Matching())._found_copies() >= 0.99


def test_large_benchmarks_are_searched_for_one_block_at_a_time(spark):
    items = [text(20) for _ in range(6)]
    rows = [(0, items[0] + " " + items[4]), (1, items[4]), (1, items[4]), (2, text(40)), (3, None),
            (None, " ".join(items))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    whole = leaks.with_leaks(docs, benchmark)
    cut = leaks.with_leaks(docs, benchmark, leaks.Matching(block=2))
    assert "scan(" in whole._jdf.queryExecution().optimizedPlan().toString()
    assert "scan(" not in cut._jdf.queryExecution().optimizedPlan().toString()  # searched and stored
    assert cut.dtypes == whole.dtypes
    assert sorted(map(str, cut.collect())) == sorted(map(str, whole.collect()))
    assert sorted(len(r.leaks) for r in cut.collect()) == [0, 0, 1, 1, 2, 6]


def test_linked_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    points = np.repeat(base, 5, 0) + rng.normal(size=(200, 16)) * 0.25
    points[7] = points[3]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] + [1.0] * 15)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.linked_vectors(
        df, plan=embeddings.IndexPlan(list_size=20, block=30)).collect()}
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    of = roots(range(200), [tuple(x) for x in np.argwhere(close)])
    exact = {i: (int(close[i].sum()) - 1, of[i]) for i in range(200)}
    right = sum(min(got[i][0], exact[i][0]) for i in exact) / sum(e[0] for e in exact.values())
    assert right >= 0.9 and all(got[i][0] <= exact[i][0] for i in exact)
    assert all(got[i] == (0, i) for i, _ in odd)


def test_chains_of_vectors_cut_into_small_blocks_stay_whole(spark):
    rng = np.random.default_rng(8)
    turns = np.array([0, 0.4, 0.8])  # the ends link with the middle only
    planes = [np.linalg.qr(rng.normal(size=(8, 2)))[0] for _ in range(80)]
    unit = np.concatenate([np.stack([np.cos(turns), np.sin(turns)], 1) @ p.T for p in planes])
    unit = unit[rng.permutation(len(unit))]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)],
                               "vec_id long, embedding array<double>")
    close = unit @ unit.T >= 0.9
    of = roots(range(len(unit)), [tuple(x) for x in np.argwhere(np.triu(close, 1))])
    exact = {i: (int(close[i].sum()) - 1, r, r == i) for i, r in of.items()}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.linked_vectors(
        df, plan=embeddings.IndexPlan(list_size=40, block=25)).collect()}
    assert {i: (got[i], exact[i]) for i in exact if got[i] != exact[i]} == {}


def test_long_vectors_that_vary_along_few_directions_keep_all_links(spark):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(300, 3)) @ np.linalg.qr(rng.normal(size=(400, 3)))[0].T
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)],
                               "vec_id long, embedding array<double>")
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    exact = dict(enumerate(((unit @ unit.T >= 0.9).sum(1) - 1).tolist()))
    got = {r.vec_id: r.n_links for r in embeddings.linked_vectors(
        df, plan=embeddings.IndexPlan(list_size=20)).collect()}
    assert sum(exact.values()) - sum(got.values()) == 0 and got == exact


def test_sets_at_the_limit_of_similarity_share_a_signature(monkeypatch):
    rng = np.random.default_rng(3)
    similarity = set_join.Similarity()

    def lost():
        signatures, missed = set_join.Signatures(similarity, 10 ** 6), 0
        for size in [*range(1, 60), 200, 700]:
            for _ in range(8):
                pool = rng.integers(0, 2 ** 63, 2 * size).astype(np.uint64)
                removed = int(rng.integers(0, size // 5 + 1))
                added = 0
                while similarity.holds(size - removed, size, size - removed + added + 1):
                    added += 1
                if similarity.holds(size - removed, size, size - removed + added):
                    a, b = np.sort(pool[:size]), np.sort(pool[removed:size + added])
                    missed += not len(np.intersect1d(signatures.of(a), signatures.of(b)))
        return missed, any(band.loose for band in signatures.bands)

    assert lost()[0] == 0
    monkeypatch.setattr(set_join, "SPARE", 1)  # makes one-deletion neighbourhoods worth their cost
    monkeypatch.setattr(set_join, "MEETING", 1e6)
    assert lost() == (0, True)

"""Personal data, whitening and the tree of conversations on rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm import jobs, personal, prefix_trie, whitening

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plainly_marked(text):
    def holds(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == "ip":
            return all(int(p) <= 255 for p in match.split("."))
        if kind == "card":
            total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
                        for i, d in enumerate(reversed(digits)))
            return 14 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15
    return sorted((*m.span(), kind) for kind, p in PATTERNS.items()
                  for m in re.finditer(p, text) if holds(kind, m[0]))


def test_marked_spans_equal_the_plain_patterns():
    rng = random.Random(2)
    pieces = ["@", ".", "+", "-", " ", "(", ")", "a", "b.c", "x@y.de", "1", "25", "0", "999", "10.0.0.1",
              "+49 ", "4111 1111 1111 1111", "000", "é", "_"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        assert sorted(personal.marked_spans(text)) == plainly_marked(text), text


@pytest.fixture(scope="module")
def contacts(spark):
    """Contact blocks among invented numbers; all of it is made up."""
    rng = random.Random(4)
    rows = []
    for i in range(400):
        phone = f"({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
        number = rng.randrange(10 ** 9, 10 ** 12)
        rows.append((i, f"order {number} for kim.{i}@mail.example.com, phone +1 {phone} " + "word " * 30))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_repeats_of_marked_data_are_found_and_other_numbers_left(spark, contacts):
    model = personal.fit_field(contacts)
    far = "word " * 200
    text = f"call +1 (222) 555-1234 or write to lee.7@mail.example.com {far}"
    found = lambda t: [t[s:e] for s, e, _, marked in personal.personal_spans(t, model) if not marked]
    assert found(f"{text} again 222.555.1234 {far} by lee.7, order 555812349987") == ["222.555.1234", "lee.7"]
    assert found(text) == []
    assert found("order 555812349987 of 2023-01-02 10 and 123456789012") == []


def test_personal_data_of_odd_rows(spark, contacts):
    long_text = "9" * 300_000 + " a@b.de " + "x." * 200_000
    rows = [(1, None, 5), (1, None, 5), (2, "", None), (None, "a@b.de", 1), (3, long_text, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans long")
    got = personal.find_personal_data(docs, personal.fit_field(docs)).collect()
    assert Counter((r.doc_id, len(r.spans)) for r in got) == Counter(
        [(1, 0), (1, 0), (2, 0), (None, 1), (3, 1)])
    none = docs.limit(0)
    assert personal.find_personal_data(none, personal.fit_field(none)).count() == 0


@pytest.mark.parametrize("case", ["random", "clusters", "diagonal", "low rank", "one", "two", "zero"])
def test_leading_components_equal_a_full_decomposition(case):
    rng = np.random.default_rng(3)
    size = {"one": 1, "two": 2}.get(case, 40)
    q = np.linalg.qr(rng.standard_normal((size, size)))[0]
    values = {"clusters": np.repeat([9.0, 9.0 - 1e-9, 4.0, 1.0], 10), "zero": np.zeros(size),
              "low rank": np.arange(size) * (np.arange(size) > 36)}.get(case, rng.random(size) * 50)
    a = np.diag(values) if case == "diagonal" else q * values @ q.T
    a = (a + a.T) / 2
    k = min(12, size)
    got, vectors = whitening.leading_components(a, k)
    assert np.allclose(got, np.sort(values)[::-1][:k], atol=1e-12 * max(1, values.max()))
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * got, atol=1e-12 * max(1, values.max()))


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(5)
    x = (rng.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 1]).round(3)
    rows = [(i, v.tolist(), "n") for i, v in enumerate(x)]
    rows += [(0, rows[0][1], "n")] * 50  # copies weigh nothing
    odd = [(7, None, None), (7, [1.0, None, 0.0, 0.0, 0.0, 0.0], None), (8, [float("nan")] * 6, None),
           (8, [float("inf")] * 6, None), (9, [], None), (9, [1.0], None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n string")
    got = whitening.whitened_vectors(df, k=4).collect()
    assert len(got) == 350 and {r.n for r in got} == {300}
    first = {r.vec_id: r for r in got}
    y = np.array([first[i].whitened for i in range(300)])
    assert np.allclose(y.T @ y / 300, np.eye(4), atol=1e-9) and got[0].identity_error < 1e-9
    steps = np.floor(x * 64).astype(int)
    assert first[3].deviation == int(((300 * steps[3] - steps.sum(0)) ** 2).sum())
    equal = df.where("vec_id = 0")
    assert [r.whitened for r in whitening.whitened_vectors(equal).collect()] == [[]] * 51
    assert whitening.whitened_vectors(df.limit(0)).count() == 0


def tree_by_hand(conversations):
    members, words = {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    parents = Counter(n[:-1] for n in members if n)
    leaves, saved = Counter(), Counter()
    for node, of in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in parents
            saved[node[:d]] += (len(of) - 1) * len(node[-1][1].split()) if node else 0
    return sorted((min(of), len(n), min(members[n[:-1]]) if n else -1, len(of), parents[n], leaves[n],
                   saved[n]) for n, of in members.items())


@pytest.mark.parametrize("chunk", [2, 100_000])
def test_conversation_tree_equals_one_built_by_hand(spark, monkeypatch, chunk):
    monkeypatch.setattr(prefix_trie, "CHUNK", chunk)
    rng = random.Random(chunk)
    long = [("user", f"w {i}") for i in range(40)]
    conversations = {i: [rng.choice([("user", "a b"), ("user", "c"), ("bot", "a b")])
                         for _ in range(rng.randrange(5))] for i in range(60)}
    conversations |= {100: long, 101: long[:30] + [("user", "x")], 102: long}
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    tree = jobs.shared_beginnings(prefix_trie.numbered_turns(df), ids).collect()
    got = sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:7])
                 for r in tree)
    assert got == tree_by_hand(conversations)


def test_conversation_tree_of_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", ""), (1, 0, "user", ""), (2, 5, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tree = lambda d: jobs.shared_beginnings(prefix_trie.numbered_turns(d), d.select("conv_id")).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in tree(df)) == [
        (1, 0, 2), (1, 1, 2), (1, 2, 1), (1, 3, 1)]
    assert tree(df.limit(0)) == []

"""Moved middles, nearest vectors and filter overlap, against plain Python over small made-up rows."""

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm.fill_in_middle import exchange, fill_in_middle, restored_text
from orderlens.llm.filter_audit import audit_filters, check_documents, difference, union
from orderlens.llm.vector_search import Lists, balanced_centroids, nearest_vectors, squares

DOCUMENTS = "doc_id long, text string, lang string, fim int, words int, digest string"


def moved_plainly(doc_id, text, rate=100, spm=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i: i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = ("".join(lines[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    output = f"<S>{s}<P>{p}<M>{m}" if h[3] % 100 < spm else f"<P>{p}<S>{s}<M>{m}"
    return len(lines), "spm" if output[1] == "S" else "psm", len(p), len(m), output


def test_segments_change_places():
    rng = random.Random(3)
    for size in (0, 1, 2, 7, 300_000):
        data = np.frombuffer(rng.randbytes(size), dtype=np.uint8)
        lo, cut, hi = sorted(rng.randint(0, size) for _ in range(3))
        swapped = data.copy()
        exchange(swapped, lo, cut, hi)
        assert swapped.tobytes() == b"".join(data[a:b].tobytes() for a, b in ((0, lo), (cut, hi), (lo, cut), (hi, size)))


@pytest.mark.parametrize("rate, spm", [(100, 50), (30, 100)])
def test_middles_move_and_come_back(spark, rate, spm):
    rng = random.Random(5)
    pieces = ["a\n", "é😀", "\n", "<", "P>", " x<S", ">\n", "\r\n", "long line " * 50 + "\n", " ", "\x00"]
    texts = [None, "", "\n", "x", "<P>", "a\n" * 200_000] + ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(400)]
    rows = [(None if i == 9 else i % 390, t, "x", 1, 2, "d") for i, t in enumerate(texts)]
    moved = fill_in_middle(spark.createDataFrame(rows, DOCUMENTS), rate=rate, spm=spm)
    assert sorted(moved.columns) == sorted(f.split()[0] for f in DOCUMENTS.split(", "))
    got = moved.select("doc_id", "text", "fim.*", restored_text()("fim.output", "fim.form").alias("restored")).collect()
    assert len(got) == len(rows) and {r.form for r in got} >= {"plain", "spm"}
    for r in got:
        assert tuple(r)[2:7] == moved_plainly(r.doc_id, r.text, rate, spm) and r.restored == (r.text or "")
    assert fill_in_middle(spark.createDataFrame([], DOCUMENTS)).count() == 0


def nearest_plainly(rows, query, k):
    mine = next(np.array(v) for i, v in rows if i == query)
    return sorted((float(np.sqrt(((np.array(v) - mine) ** 2).sum())), i) for i, v in rows if i != query)[:k]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16)) * 4
    good = [(i, (centres[i % 12] + rng.normal(size=16)).tolist()) for i in range(3000)]
    good += [(i, good[7][1]) for i in range(3000, 4500)]  # A third of all rows are copies.
    odd = [(5000, None), (5100, []), (5200, [0.0] * 16), (5300, [1.0] * 15 + [None]), (5400, [float("nan")] * 16), (5500, [1.0] * 3), (None, [1.0] * 16)]
    df = spark.createDataFrame([(i, v, "x", 0) for i, v in good + odd], "vec_id long, embedding array<double>, score string, id int")
    found = {}
    for r in nearest_vectors(df, df.where("vec_id % 100 = 0 or vec_id = 7")).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.score, r.vec_id))
    queries = [i for i, _ in good if i % 100 == 0 or i == 7]
    assert sorted(found) == queries
    vectors, hits = dict(good), 0
    for q in queries:
        got, want = sorted(found[q]), nearest_plainly(good, q, 10)
        assert [r for r, *_ in got] == list(range(1, 11)) and [x[1:] for x in got] == sorted(x[1:] for x in got)
        assert all(s == pytest.approx(float(np.linalg.norm(np.array(vectors[i]) - vectors[q])), abs=1e-9) for _, s, i in got)
        hits += len({i for *_, i in got} & {i for _, i in want})
    assert hits >= 0.95 * 10 * len(queries)
    # All copies are equally near, so those with the smallest ids come first.
    assert [i for *_, i in sorted(found[4000])] == [7, *range(3000, 3009)]


def test_nearest_vectors_of_few_or_none(spark):
    df = spark.createDataFrame([(100, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0, 1.0])], "vec_id long, embedding array<float>")
    got = nearest_vectors(df, df.where("vec_id = 100")).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(100, 1, 2, 1.0), (100, 2, 3, 1.0)]
    assert nearest_vectors(df.where("vec_id = 100"), df).where("query_id = 100").count() == 0
    assert nearest_vectors(df.limit(0), df).count() == nearest_vectors(df, df.limit(0)).count() == 0


def test_graph_finds_the_nearest_centroids():
    rng = np.random.default_rng(4)
    sample = rng.normal(size=(20_000, 24)) + rng.normal(size=(30, 24))[rng.integers(0, 30, 20_000)] * 5
    centroids = balanced_centroids(sample, 400)
    lists = Lists(centroids)
    lists.learn_sizes(sample, len(sample), 0.0, 1)
    assert lists.held.sum() == 20_000 and np.percentile(lists.held, 95) <= 3 * 50
    asked = sample[:500]
    assert np.mean(lists.around(asked, 0.1).argmin(1) == squares(asked, centroids).argmin(1)) >= 0.97


def test_posting_lists_merge():
    rng = random.Random(8)
    for _ in range(300):
        lists = [sorted(rng.sample(range(60), rng.randint(0, 40))) for _ in range(rng.randint(0, 5))]
        gone = union(lists)
        assert gone == sorted({x for some in lists for x in some})
        mine = sorted(rng.sample(range(60), rng.randint(0, 60)))
        assert difference(mine, gone) == sorted(set(mine) - set(gone))


def test_filter_overlap(spark):
    rng = random.Random(6)
    texts = [None, "", " \t", "w " * 199, "a b", "a A", "#", "É" * 40] + [" ".join(rng.choices(["x", "Yy", "z&", "ü", str(rng.random())], k=rng.choice([3, 250]))) for _ in range(30)]
    rows = [(i if i != 50 else None, rng.choice(texts), rng.choice(["en", "de", None, ""]), 1, 2, "d") for i in rng.sample(range(0, 60_000), 299)] + [(None, "w", "en", 1, 2, "d")]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i, *_ in rows[:150]]
    checked = check_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    filters = {"A": F.col("short"), "B": F.col("repetitive"), "C": F.col("shouting"), "D": F.col("marked"), "E": F.col("copied")}
    got = sorted(map(tuple, audit_filters(checked, filters, F.col("lang"), F.col("good"), F.col("toxic")).collect()))

    marks, first = {i: (q == 1, t == 1) for i, q, t in labels}, {}
    for i, t, *_ in rows:
        if i is not None:
            first[t or ""] = min(first.get(t or "", i), i)
    parts = {}
    for i, t, lang, *_ in rows:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
                 "D": bool(re.search(r"[#$%&*|]", t)), "E": i is not None and i > first[t]}
        parts.setdefault(lang or "", []).append(({k for k in fails if fails[k]}, *marks.get(i, (False, False))))
    want = []
    for part, docs_of in parts.items():
        steps, total = [], dict.fromkeys(filters, 0)
        for order in permutations("ABCDE"):
            left = docs_of
            for at, k in enumerate(order):
                removed, left = [d for d in left if k in d[0]], [d for d in left if k not in d[0]]
                total[k] += len(removed)
                steps.append((k, part, "".join(order), at + 1, len(left), len(removed), sum(k in d[0] for d in docs_of) - len(removed),
                              sum(d[0] == {k} for d in docs_of), sum(d[1] for d in removed), sum(d[2] for d in removed)))
        want += [(*row, total[k]) for k, *row in steps]
    assert got == sorted(want) and len(got) == 3 * 600
    assert audit_filters(checked.limit(0), filters, F.col("lang"), F.col("good"), F.col("toxic")).count() == 0

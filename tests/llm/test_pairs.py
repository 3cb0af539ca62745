"""Similarity joins, decontamination and passages against brute force on small made-up texts."""

import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import keep_one_of_each_group
from orderlens.llm.components import connected_components
from orderlens.llm.decontamination import contained_items
from orderlens.llm.jaccard_join import Bands, _plausible, profile, signatures, similar_documents
from orderlens.llm.line_templates import _templates, drop_recurring_lines
from orderlens.llm.repeated_passages import WIDTH, align, chain, repeated_passages
from orderlens.llm.vector_dedup import similar_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, digest string, node int"


def texts(seed=3, base=12, copies=7):
    """Made-up documents: some unrelated, and changed copies of each."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    out = []
    for _ in range(base):
        first = rng.choices(words, k=rng.choice([4, 12, 40, 150, 600]))
        for c in range(copies):
            out.append(" ".join(w if rng.random() > 0.01 * c else rng.choice(words) for w in first))
    return out + [None, "", " \t\n", "one", "ONE", "one two", "ÉÉ é"]


def shingles(text, width):
    w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i: i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())


def roots(n, linked):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return [find(x) for x in range(n)]


@pytest.mark.parametrize("width, percent, differing", [(3, 90, 1), (5, 80, 0), (5, 80, 2)])
def test_similar_documents_equal_brute_force(spark, width, percent, differing):
    rows = texts()
    sets = [shingles(t, width) for t in rows]
    linked = [(a, b) for a, b in itertools.combinations(range(len(rows)), 2)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(rows)], COLUMNS)
    got = sorted(map(tuple, similar_documents(df, width, percent, differing).collect()))
    assert got == [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, roots(len(rows), linked)))]
    assert linked and len({r for *_, r in got}) > 12
    assert similar_documents(df.limit(0)).count() == 0


def test_one_of_each_pair_right_at_the_threshold_stays(spark):
    # Made-up words: 32 of the 40 different five-word shingles of a pair are common to both.
    rng = random.Random(12)
    fresh = lambda n: [f"v{rng.randrange(10**9)}" for _ in range(n)]
    rows = []
    for i in range(0, 2000, 2):
        common = fresh(36)
        rows += [(i, " ".join(common + fresh(4)), "x", 1), (i + 1, " ".join(common + fresh(4)), "x", 1)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 2000, 2))


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(5)
    for percent, differing in ((80, 0), (90, 0), (90, 1)):
        bands = Bands(percent, differing)
        for size in (1, 2, 5, 9, 10, 11, 30, 99, 100, 101, 700, 3000):
            for _ in range(20):
                a = rng.integers(0, 2**63, size, dtype=np.uint64)
                out = rng.integers(0, size * (100 - percent) // 100 + 1)
                b = np.unique(a[out:])
                a = np.unique(a)
                if 100 * len(b) >= percent * len(a):
                    assert np.intersect1d(signatures(a, bands), signatures(b, bands)).size


@pytest.mark.parametrize("sets", [2, 5, 40])
@pytest.mark.parametrize("size", [60, 700, 5000])
def test_profiles_part_sets_that_only_share_a_passage(size, sets):
    rng = np.random.default_rng(size + sets)
    fresh = lambda n: rng.integers(0, 2**63, n, dtype=np.uint64)

    def ties(common, mark):
        # The own parts of the sets differ a little in length, so their profiles do too.
        own = [np.append(common, fresh(size - len(common) + i % 3)) for i in range(sets)]
        rows = pa.RecordBatch.from_pydict({"mark": [mark] * sets, "digest": list(range(sets)), "n_shingles": [len(s) for s in own],
                                           "profile": [profile(s) for s in own]})
        return {(a, b) for batch in _plausible(80)([rows]) for a, b in zip(*(c.to_pylist() for c in batch.columns))}

    assert not ties(fresh(size // 2), 1)
    # Sets that have nine tenths of their shingles in common all stay tied.
    assert len(set(roots(sets, ties(fresh(size * 95 // 100), 2)))) == 1


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 16))
    vectors = [(c + rng.standard_normal(16) * 0.05 * k).tolist() for c in centres for k in range(5)]
    vectors += [vectors[0], vectors[0], [v * 1e200 for v in vectors[0]], None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    good = [bool(v) and None not in v and bool(np.isfinite(v).all()) and any(v) and len(v) == 16 for v in vectors]
    unit = np.array([np.array(v) / np.abs(v).max() if g else np.zeros(16) for v, g in zip(vectors, good)])
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-300)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    expected = roots(len(vectors), zip(*np.nonzero(near)))
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, node int")
    got = sorted(map(tuple, similar_vectors(df).collect()))
    assert got == [(i, int(near[i].sum()), r, i == r) for i, r in enumerate(expected)]
    assert similar_vectors(df.limit(0)).count() == 0


def test_contained_items_equal_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    items = [" ".join(rng.choices(words, k=k)) for k in (3, 5, 15, 40, 60)] * 2 + [None, "", "w1"]
    docs = [None, "", "w1", items[0]]
    for cut in range(8):
        for item in items[1:5]:
            kept = item.split()[cut * len(item.split()) // 20:]
            docs.append(" ".join(rng.choices(words, k=400) + kept + rng.choices(words, k=300)))
    a = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(docs)], COLUMNS)
    b = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    size = lambda text: len((text or "").split())
    holds = lambda t, s: (x := shingles(s, min(5, size(s)))) and 10 * len(x & shingles(t, min(5, size(s)))) >= 8 * len(x)
    expected = {(d, i, size(s) < min(5, size(t))) for d, t in enumerate(docs) for i, s in enumerate(items) if s and t and holds(t, s)}
    assert any(brief for _, _, brief in expected)
    assert {(r.doc_id, r.item_id, r.brief) for r in contained_items(a, b).collect()} == expected
    assert contained_items(a, b.limit(0)).count() == contained_items(a.limit(0), b).count() == 0


def test_chains_are_the_best_ones():
    rng = np.random.default_rng(4)
    for _ in range(40):
        own, other = np.sort(rng.integers(0, 60, 12)), rng.integers(0, 60, 12)
        # Every pair once; the score of the best chain by plain dynamic programming.
        own, other = np.unique(np.stack([own, other], axis=1), axis=0).T
        score = []
        for i in range(len(own)):
            before = [score[j] - 0.2 * (own[i] - own[j] + other[i] - other[j]) for j in range(i) if own[j] < own[i] and other[j] < other[i]]
            score.append(12 + max([0.0, *before]))
        found = chain(own, other)
        assert sorted(i for c in found for i in c) == list(range(len(own)))
        best = max(12 * len(c) - 0.2 * (own[c[-1]] - own[c[0]] + other[c[-1]] - other[c[0]]) for c in found)
        assert best <= max(score) + 1e-9
        assert all((np.diff(own[c]) > 0).all() and (np.diff(other[c]) > 0).all() for c in found)
    assert align(np.array([0, 5, 10]), np.array([7, 12, 17])) == (10 + WIDTH, 10 + WIDTH)


def test_passages_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(6)
    fresh = lambda n: [f"v{rng.randrange(10**9)}" for _ in range(n)]
    shared, short = fresh(50), fresh(30)
    fuzzy = [w if i not in (28, 55) else "changed" for i, w in enumerate(fresh(90))]
    docs = [fresh(50) + shared + fresh(50), fresh(200), fresh(10) + shared, shared + fresh(400), fresh(9) + short, short, fuzzy,
            fresh(70) + ["other" if w == "changed" else w for w in fuzzy] + fresh(5)]
    df = spark.createDataFrame([(i, " ".join(d), "x", 1) for i, d in enumerate(docs)] + [(90, None, "", 0), (91, "", "", 0), (None, " ".join(shared), "", 0)], COLUMNS)
    got = sorted(map(tuple, repeated_passages(df).collect()))
    assert [(d, o) for d, *_, o in got] == [(2, [0]), (3, [0]), (7, [6])]
    # Traces are short, so a passage may seem to go on for a few more words.
    assert all(0 <= s - a <= 5 and 0 <= b - e <= 5 for (_, a, b, *_), (s, e) in zip(got, [(10, 60), (0, 50), (70, 160)]))
    assert repeated_passages(df.limit(0)).count() == 0


def test_passages_with_a_change_every_few_words_are_found(spark):
    # Made-up words; every tenth to fifteenth word of a passage differs in its second document.
    rng = random.Random(8)
    fresh = lambda n: [f"v{rng.randrange(10**9)}" for _ in range(n)]
    docs, expected = [], []
    for every, length in itertools.product((10, 12, 15), (60, 90, 150, 400)):
        passage = fresh(length)
        edited = [w if i % every != every // 2 else "changed" for i, w in enumerate(passage)]
        docs += [fresh(40) + passage + fresh(40), fresh(70) + edited + fresh(20)]
        expected.append((len(docs) - 1, [len(docs) - 2], length, length - edited.count("changed")))
    df = spark.createDataFrame([(i, " ".join(d), "x", 1) for i, d in enumerate(docs)], COLUMNS)
    got = sorted(map(tuple, repeated_passages(df).collect()))
    assert [(d, o) for d, *_, o in got] == [(d, o) for d, o, *_ in expected]
    assert all(abs(a - 70) <= 5 and abs(b - 70 - n) <= 5 and abs(e - same) <= 0.1 * n for (_, a, b, e, _), (*_, n, same) in zip(got, expected))


def test_runs_of_words_that_agree_by_chance_are_no_passage(spark):
    # Made-up words; the last text consists of short phrases that each stand in another document.
    rng = random.Random(9)
    fresh = lambda n: [f"v{rng.randrange(10**9)}" for _ in range(n)]
    phrases = [fresh(9) for _ in range(20)]
    docs = [fresh(30) + p + fresh(30) for p in phrases] + [sum(phrases, [])]
    df = spark.createDataFrame([(i, " ".join(d), "x", 1) for i, d in enumerate(docs)], COLUMNS)
    assert repeated_passages(df).count() == 0


def test_recurring_lines_go_and_others_stay(spark):
    # Made-up log lines: numbers vary, and so does a user name.
    user = "session of user {} was opened on the main host at noon"
    docs = ["kept line alpha\nrequest 17 took 3 ms\n\n" + user.format("ann"), "request 9 took 44 ms\nkept line beta\n" + user.format("bob"),
            user.format("eve") + "\nrequest 1 took 1 ms", None, "", "kept line gamma\nkept line gamma\nkept line gamma"]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(docs)], COLUMNS)
    got = {r.doc_id: (r.text, r.lines.total, r.lines.dropped, r.digest) for r in drop_recurring_lines(df).collect()}
    assert got == {0: ("kept line alpha\n", 4, 2, "x"), 1: ("kept line beta", 3, 2, "x"), 2: ("", 2, 2, "x"), 3: (None, 0, 0, "x"), 4: ("", 1, 0, "x"), 5: (docs[5], 3, 0, "x")}
    assert drop_recurring_lines(df.limit(0)).count() == 0


def test_lines_with_several_fields_and_short_ones_go(spark):
    # Made-up lines: names and places vary, and every document also has a line that only begins like others.
    names = ["anna", "omar", "eve", "ben", "lin", "kai", "mia", "tom", "zoe", "sam"]
    own = "the river {0}a {0}b {0}c {0}d past"
    docs = [f"Posted by {n}\n" + own.format(n) for n in names]
    docs += [f"session of user {n} was opened on the main host in {n}town at noon\n" + own.format(n) for n in names[:3]]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(docs)], COLUMNS)
    got = {r.doc_id: r.text for r in drop_recurring_lines(df).collect()}
    assert got == {i: t.split("\n")[1] for i, t in enumerate(docs)}


def test_a_template_is_marked_once_in_each_document():
    lines = "one two three four five six seven\n"
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([lines * 3, lines])], ["doc", "text"])
    rows = pa.Table.from_batches(list(_templates([batch]))).to_pylist()
    marked = [(r["doc"], r["template"]) for r in rows if r["fresh"]]
    assert len(marked) == len(set(marked)) and set(marked) == {(r["doc"], r["template"]) for r in rows}


def test_rows_that_repeat_a_document_do_not_make_its_lines_recur(spark):
    rows = [(1, "a line of one document alone", "x", 1)] * 4 + [(i, f"a line that {n} three documents share", "x", 1) for i, n in enumerate("789")]
    got = drop_recurring_lines(spark.createDataFrame(rows, COLUMNS)).select("text", "lines.dropped").collect()
    assert sorted(map(tuple, got)) == [("", 1)] * 3 + [(rows[0][1], 0)] * 4

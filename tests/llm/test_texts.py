"""Classifiers, personal data, mixing and token files on small made-up texts."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm.language_id import held_out_languages, identify_languages
from orderlens.llm.mixing import mix_documents
from orderlens.llm.personal_data import personal_data_report
from orderlens.llm.token_files import open_sequences, read_ids, token_file_digest, write_token_files
from orderlens.llm.toxicity import KINDS, Grammar, held_out_toxicity, learn_insults, score_toxicity

COLUMNS = "doc_id long, text string, source string, size int, label string"


def test_clauses_are_told_apart():
    grammar = Grammar(["blorp"], ["zorb"])
    count = lambda text: {k: n for k, n in zip(KINDS, grammar.count(text)) if n}
    assert count("You are an idiot. What a moron!") == {"insult at somebody": 1, "insult": 1}
    assert count("I will kill you; they burn wood") == {"threat at somebody": 1, "threat": 1}
    assert count("she is not stupid.\nHe said it was trash") == {"negated": 1, "reported": 1}
    assert count("zorbish blorp") == {"insult": 1}
    assert count("blorps and a nice day") == {}


def test_every_insult_is_learned_however_many_there_are(spark):
    # Made-up words that share no beginnings, each after many different words of toxic texts.
    letters = "bcdfghjklmnpqrst"
    insults = [a + b + c + "ish" for a in letters for b in letters for c in letters][:2500]
    rows = [(" ".join(f"zz{chr(97 + i)} {w}" for w in insults), 1) for i in range(26)]
    rows += [(" ".join(f"zz{chr(97 + i)}" for i in range(26)) + " " + "zzz " * 9, 0)] * 200
    words, stems = learn_insults(spark.createDataFrame(rows, "text string, label int"))
    grammar = Grammar(words, stems)
    assert len(words) + len(stems) >= 2500 and not [w for w in insults if grammar.count(w)[0] != 1]
    assert grammar.features(pa.array([insults[-1], "zzq", None]))[:, 0].tolist() == [np.log(2), 0, 0]


def test_toxicity_on_held_out_documents(spark, data_root):
    d = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{d}/labels.parquet")
    scored = held_out_toxicity(spark.read.parquet(f"{d}/documents.parquet"), labels)
    assert scored.count() == 10_000 and scored.where("score not between 0 and 1").count() == 0
    rows = scored.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in rows}
    assert n[1, 1] >= 0.75 * (n[1, 1] + n.get((1, 0), 0)) and n.get((0, 1), 0) <= 0.01 * n[0, 0]


def test_toxicity_without_labels_and_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "you are an idiot. you are scum.", None, 0, "x"), (2, None, None, 0, "x"), (3, "", None, 0, "x"), (None, "fine", None, 0, "x")], COLUMNS)
    labels = spark.createDataFrame([(1, None), (9, 1), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in score_toxicity(docs, labels).collect()}
    assert got == {1: 1, 2: 0, 3: 0, None: 0}
    assert score_toxicity(docs.limit(0), labels).count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = held_out_languages(docs).where("held_out").join(docs, "doc_id")
    assert got.where("lang_pred = lang").count() >= 0.98 * got.count() > 100


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3!"), (4, "the house and the garden"), (5, "é")], "doc_id long, text string")
    taught = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "le chat et le chien é", "fr"), (3, None, "fr"), (4, "x", None)], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(docs, taught).collect()} == {1: "und", 2: "und", 3: "und", 4: "en", 5: "fr"}
    assert {r.lang_pred for r in identify_languages(docs, taught.limit(0)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), taught).count() == 0


@pytest.mark.parametrize("text, base, extra", [
    # Made-up personal data throughout.
    (None, "", ""),
    ("a@b.com_x@y.zz 1.2.3.4.5.6.7.8 999.1.1.1", "email:0:7,email:7:14,ip:15:22,ip:23:30", ""),
    ("é😀\u0001 x@y.de", "email:4:10", ""),
    ("+1 (269) 555-3296 4524132264652876", "", "phone:0:17,card:18:34"),
    ("4524-1322-6465-2876 and 4524132264652877", "card:0:19", ""),
    ("1 " * 3000 + "a" * 50_000, "", ""),
])
def test_personal_data(spark, text, base, extra):
    row = personal_data_report(spark.createDataFrame([(1, text, None, 0, "x")], COLUMNS)).first()
    assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert row.spans == (base or extra)
    assert row.n_email + row.n_ip + row.n_card + row.n_phone == len([s for s in base.split(",") if s])


def luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def test_base_spans_of_random_texts_equal_plain_patterns(spark):
    plain = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    rng = random.Random(8)
    texts = ["".join(rng.choices(["1", "20", "7", "4524132264652876", ".", ".", "@", "a.b", "+", " ", "-", "(", "é", "x"], k=rng.randint(1, 150))) for _ in range(1500)]
    expected = []
    for text in texts:
        found = sorted((m.start(), k, m.end()) for k, (pattern, holds) in enumerate(plain) for m in re.finditer(pattern, text) if holds(m[0]))
        expected.append(",".join(f"{('email', 'ip', 'card', 'phone')[k]}:{a}:{b}" for a, k, b in found))
    got = personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.base_sha256 for r in got] == [hashlib.sha256(e.encode()).hexdigest() for e in expected]
    for r, base in zip(got, expected):
        places = lambda spans: [tuple(map(int, s.split(":")[1:])) for s in spans.split(",") if s]
        more = sorted(places(",".join(set(r.spans.split(",")) - set(base.split(",")))))
        assert set(base.split(",")) <= set(r.spans.split(",")) | {""}
        assert all(b <= c for (_, b), (c, _) in zip(more, more[1:])) and not [m for m in more for b in places(base) if m[0] < b[1] and b[0] < m[1]]


def test_personal_data_of_a_text_full_of_it(spark):
    # Made-up addresses and phone numbers.
    text = " ".join(f"10.0.{i % 256}.{i % 199} (555) 201-{i % 9000 + 1000}" for i in range(50_000))
    row = personal_data_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.n_ip == 50_000 and len(row.spans.split(",")) in (50_000, 100_000)


def test_mix_meets_targets_within_a_document(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randint(0, 90)), rng.choice(["a", "b", "b", "b", "c", None]), 1, "x") for i in range(3000)]
    df = spark.createDataFrame(rows + [(None, None, "a", 1, "x")], COLUMNS)
    mixed = mix_documents(df)
    assert mixed.columns == [*df.columns, "mix"] and mixed.count() == 3001
    totals = mixed.groupBy("source").agg(F.sum("mix.size").alias("size"), F.sum("mix.taken").alias("taken"), F.first("mix.target").alias("target"), F.max("mix.copies").alias("most")).collect()
    for r in totals:
        assert abs(r.taken - r.target) <= 90 and r.target <= 2 * r.size and r.most <= 2
    assert sum(r.target for r in totals) == pytest.approx(1.5 * sum(r.size for r in totals))
    assert sorted(mixed.select("doc_id", "mix.copies").na.fill(-1).collect()) == sorted(mix_documents(df).select("doc_id", "mix.copies").na.fill(-1).collect())
    assert mix_documents(df.limit(0)).count() == 0
    tilted = mix_documents(df, prior=F.when(F.col("doc_id") % 2 == 0, 1.5).otherwise(0.5)).groupBy("source").agg(F.sum("mix.taken").alias("taken"), F.first("mix.target").alias("target"))
    assert all(abs(r.taken - r.target) <= 90 for r in tilted.collect())


def test_rates_equal_those_of_a_direct_solver(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(0.9) * 3)), rng.choice("aabbbc"), 1, "x") for i in range(800)]
    mixed = mix_documents(spark.createDataFrame(rows, COLUMNS)).select("source", "mix.*").collect()
    for source in "abc":
        own = [r for r in mixed if r.source == source]
        size, target = np.array([r.size for r in own]), own[0].target
        low, high = -60.0, 60.0
        for _ in range(200):
            tilt = (low + high) / 2
            rates = np.minimum(2, np.exp(np.minimum(tilt * size, 50)))
            low, high = (low, tilt) if rates @ size > target else (tilt, high)
        assert np.allclose([r.rate for r in own], rates, atol=1e-6)
        assert len(set(np.round(rates, 6))) > 1 or target == pytest.approx(2 * size.sum())
        assert abs(sum(r.taken for r in own) - target) <= size.max() / 2 + 1


def test_token_files_hold_the_library_encoding(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["Hello, World! it's 3.14 — don't", None, "", " \n\t ", "a" * 9000, "é,é, x<|endoftext|>y. «q»,", "naïve… ,.;:!? 12,5 A.B.C", "日本語。テスト ß İ"]
    odd += ["x <|endoftext|> y <|ENDOFTEXT|> z <|EndOfText|>", "<|ENDOFTEXT|> then <|endoftext|> The THE the"]
    odd += [" ".join(random.Random(i).choices(["The", "the,", "cat's", "X9:", "été", "été,"], k=700)) for i in range(6)]
    df = spark.createDataFrame([(i * 3, t, "s", 0, "x") for i, t in enumerate(odd)], COLUMNS)
    index = write_token_files(df.repartition(3), path, length=64)
    digest = {r.doc_id: r for r in token_file_digest(index).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    places = {r.doc_id: r for r in index.collect()}
    for i, text in enumerate(odd):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        row, place = digest[i * 3], places[i * 3]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        assert read_ids(open_sequences(place.file), place.at, place.n_tokens, {}).tolist() == ids.tolist()
        start += len(ids)
    file = open_sequences(places[0].file)
    masks = np.concatenate([file.get_batch(k).column("mask").flatten().to_numpy(zero_copy_only=False) for k in range(file.num_record_batches)])
    assert masks.sum() == sum(p.n_tokens for p in places.values() if p.file == places[0].file) and len(masks) % 64 == 0
    assert token_file_digest(write_token_files(df.limit(0), path)).count() == 0

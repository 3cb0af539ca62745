"""Personal data in texts, by weak supervision and with DataFrame expressions alone.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Looser
patterns propose further spans, such as a phone number and a card number that run into each
other. Four labelers vote on each proposal: its form, a gazetteer, the words before it and
the characters around it. Expectation-maximisation estimates from the votes alone how
reliable the labelers are and how likely each proposal is, and these likelihoods train
the classifier that decides.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.groups import stored

KINDS = ("email", "ip", "card", "phone")

# The patterns take whole runs of characters without giving any back, and begin only where a run
# begins or the last match ended. So they find what the plain forms find, in time linear in the text.
LOCAL, DIGIT = r"[A-Za-z0-9._%+-]", "[0-9]"
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": rf"(?:(?<!{DIGIT})|\G){DIGIT}++(?:\.{DIGIT}++){{3}}",
    "card": rf"{DIGIT}(?:[\x20-]?{DIGIT})++",
    "phone": rf"\+{DIGIT}[\x20().0-9-]+{DIGIT}",
}
PROPOSALS = {
    "email": rf"(?<!{LOCAL}){LOCAL}++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++",
    "card": rf"(?<!{DIGIT})(?:{DIGIT}{{13,19}}|{DIGIT}{{4}}(?:[\x20-]{DIGIT}{{4}}){{3}})(?!{DIGIT})",
    "phone": rf"(?<![0-9+])(?:\+{DIGIT}{{1,3}}[\x20.-]?)?\(?{DIGIT}{{3}}\)?[\x20.-]{{1,2}}{DIGIT}{{3}}[\x20.-]{DIGIT}{{4}}(?!{DIGIT})",
}
# Gazetteers: common top-level domains, prefixes of card issuers, and country calling codes.
DOMAINS = "com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|be|pt|pl|se|us|ca|au|jp|cn|in|br|mx"
ISSUERS = "4|5[1-5]|2[2-7]|3[4-7]|6011|65"
CALLING_CODES = "1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
# Words before a span that speak for personal data of a kind, and words that speak against any.
CUES = {"email": "mail|contact|write", "ip": r"\bip\b|host|server|address", "card": "card|visa|credit|pay", "phone": "phone|tel|call|mobile|fax"}
COUNTER_CUES = r"version|isbn|order|invoice|serial|token|licen[cs]e"
LABELERS = ("form", "gazetteer", "context", "edges")
CONTEXT = 24


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, all numbers before it combined, from 0 on.

    Arrays grow by copying, so this works in pieces of about the square root of the length."""
    def upto(part: Column) -> Column:
        return F.aggregate(part, F.array(F.lit(0)), lambda done, v: F.concat(done, F.array(combine(F.element_at(done, F.lit(-1)), v))))

    def join(parts: Column) -> Column:
        offsets = upto(F.transform(parts, lambda part: F.element_at(part, F.lit(-1))))
        return F.flatten(F.zip_with(parts, F.slice(offsets, F.lit(1), F.size(parts)), lambda part, offset: F.transform(
            F.slice(part, F.lit(1), F.size(part) - 1), lambda v: combine(v, offset))))

    def cut(whole: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(whole))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(whole), length), lambda at: upto(F.slice(whole, at, length)))

    return let(values, lambda whole: F.when(F.size(whole) > 0, let(cut(whole), join)).otherwise(F.expr("cast(array() as array<int>)")))


def spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern, leftmost first and apart from each other, with what surrounds them.

    Positions count code points from 0, and the end is exclusive. ``text`` has no character U+0001.
    """
    split = F.split(F.regexp_replace(text, F.lit(pattern), F.lit("\u0001$0\u0001")), "\u0001", -1)
    nothing = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,found:string,before:string,after:string>>)")

    def place(pieces: Column) -> Column:
        # Every second piece is a match.
        return let(running(F.transform(pieces, F.length), lambda x, y: x + y), lambda starts: F.transform(
            F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2)), lambda i: F.struct(
                F.get(starts, i).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), F.get(starts, i + 1).alias("end"), F.get(pieces, i).alias("found"),
                F.right(F.get(pieces, i - 1), F.lit(CONTEXT)).alias("before"), F.left(F.get(pieces, i + 1), F.lit(1)).alias("after"))))

    return let(split, lambda pieces: F.when(F.size(pieces) > 1, place(pieces)).otherwise(nothing))


def apart_from(found: Column, taken: Column) -> Column:
    """The spans of ``found`` that overlap none of ``taken``.

    In order of position, a span overlaps an earlier one if one that starts before its end reaches beyond its start."""
    mark = lambda s, at, own, end: F.struct(at.alias("at"), F.lit(own).alias("own"), end.alias("end"), s.alias("span"))
    marks = F.array_sort(F.concat(F.transform(taken, lambda s: mark(s, s["start"], 1, s["end"])), F.transform(found, lambda s: mark(s, s["end"], 0, F.lit(0)))))

    def clear(sorted_marks: Column) -> Column:
        reach = running(F.transform(sorted_marks, lambda m: m["end"]), F.greatest)
        kept = F.zip_with(sorted_marks, reach, lambda m, r: F.when((m["own"] == 0) & (r <= m["span"]["start"]), m["span"]))
        return F.array_compact(kept)

    return let(marks, clear)


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def valid(span: Column) -> Column:
    """Whether a match of a fixed pattern keeps the rule of its kind."""
    number = digits(span["found"])
    small = lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})$")
    parts = F.forall(F.split(span["found"], r"\."), small)
    return (F.when(span["kind"] == 1, parts)
            .when(span["kind"] == 2, F.length(number).between(12, 19) & F.call_function("luhn_check", number))
            .when(span["kind"] == 3, F.length(number).between(9, 15)).otherwise(True))


def vote(yes: Column, no: Column) -> Column:
    """1 for, 2 against, 0 without an opinion."""
    return F.when(yes, 1).when(no, 2).otherwise(0)


def votes(span: Column) -> Column:
    """The labelers' votes on a span."""
    found, number, kind = F.lower(span["found"]), digits(span["found"]), span["kind"]
    before = F.lower(F.coalesce(span["before"], F.lit("")))
    form = (F.when(kind == 2, F.call_function("luhn_check", number)).when(kind == 3, F.length(number).between(10, 13))
            .when(kind == 0, found.rlike(r"[a-z].*(@|at).*[a-z]{2,}$")).otherwise(valid(span)))
    listed = (F.when(kind == 0, found.rlike(rf"(\.|dot[)\]]\x20?)({DOMAINS})$")).when(kind == 1, ~found.rlike(r"^(0|10|127|22[4-9]|2[3-5][0-9])\."))
              .when(kind == 2, number.rlike(f"^({ISSUERS})")).otherwise(found.rlike(rf"^\+({CALLING_CODES})") | found.rlike(r"^\(?[2-9]")))
    cue = reduce(lambda c, k: c.when(kind == KINDS.index(k), before.rlike(CUES[k])), KINDS[1:], F.when(kind == 0, before.rlike(CUES["email"])))
    touching = before.rlike(r"[\p{L}_=/#]$") | F.coalesce(span["after"], F.lit("")).rlike(r"^[\p{L}_=/#]")
    return F.array(vote(form, ~form), vote(listed, ~listed), vote(cue, before.rlike(COUNTER_CUES)), vote(~touching, touching))


def estimate(counts: list[tuple[int, tuple[int, ...], int]]) -> np.ndarray:
    """Likelihood of each row (kind, votes, number of spans) by expectation-maximisation.

    Given whether a span is personal data, labelers vote independently, each with reliabilities of its
    own. Labelers are taken to be better than chance at first; no true label is needed.
    """
    kind = np.array([c[0] for c in counts])
    cast = np.array([c[1] for c in counts])
    weight = np.array([c[2] for c in counts], dtype=float)
    likely = np.clip(0.5 + 0.2 * ((cast == 1).sum(axis=1) - (cast == 2).sum(axis=1)), 0.05, 0.95)
    for _ in range(200):
        log_odds = np.zeros(len(counts))
        for k in np.unique(kind):
            own = kind == k
            log_odds[own] = np.log((weight[own] @ likely[own] + 1) / (weight[own] @ (1 - likely[own]) + 1))
        for j in range(cast.shape[1]):
            # A few imagined votes keep the labelers better than chance where data are few.
            yes = np.array([weight[cast[:, j] == v] @ likely[cast[:, j] == v] for v in range(3)]) + [1, 3, 1]
            no = np.array([weight[cast[:, j] == v] @ (1 - likely[cast[:, j] == v]) for v in range(3)]) + [1, 1, 3]
            log_odds += np.log(yes / yes.sum() / (no / no.sum()))[cast[:, j]]
        new = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        if np.abs(new - likely).max() < 1e-9:
            break
        likely = new
    return likely


def train(counts: list[tuple[int, tuple[int, ...], int]], likely: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression on the estimated likelihoods: weights of kinds, then of votes for and against."""
    x = np.array([[*(float(k == i) for i in range(len(KINDS))), *(float(v == s) for v in cast for s in (1, 2))] for k, cast, _ in counts])
    n = np.array([c[2] for c in counts], dtype=float)
    n *= min(1.0, 1e4 / n.sum())
    weights = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), x.T @ (n * (likely - p)) - ridge * weights)
        weights += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-9:
            break
    return weights


def joined(found: Column) -> Column:
    """Spans as kind:start:end, in order of start and kind."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, base, spans), one per document: lists of (start, kind, end) with kind an index into ``KINDS``.

    ``base`` has the valid matches of the fixed patterns. ``spans`` also has the proposals that the
    trained classifier accepts; these overlap no base span and no proposal before them.

    A null or empty text has no spans. Repeated rows are treated alike. Other columns are ignored. An
    empty table gives an empty result.
    """
    text = F.translate(F.coalesce("text", F.lit("")), "\u0001", "\u0002")
    texts = documents.select("doc_id", text.alias("text"))
    # Few texts have digits or at signs in the right places; only those are searched for spans.
    hints = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": DIGIT, "phone": r"\+[0-9]"}
    some = {k: F.when(F.col("text").rlike(hints[k]), spans(F.col("text"), k, PATTERNS[k])) for k in KINDS}
    base = F.filter(F.flatten(F.array_compact(F.array(*some.values()))), valid)
    loose = {"email": r"[(\[]at[)\]]", "card": "[0-9]{4}", "phone": "[0-9]{3}[ .-][0-9]{4}"}
    more = F.flatten(F.array_compact(F.array(*[F.when(F.col("text").rlike(loose[k]), spans(F.col("text"), k, PROPOSALS[k])) for k in PROPOSALS])))
    read = texts.select("doc_id", base.alias("base"), more.alias("more"))
    apart = let(F.filter("more", valid), lambda more: F.when(F.size(more) > 0, apart_from(more, F.col("base"))).otherwise(more))
    read = read.select("doc_id", "base", apart.alias("apart"))
    plain = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    voted = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), votes(s).alias("votes"))
    read = stored(read.select("doc_id", F.transform("base", voted).alias("base"), F.transform("apart", voted).alias("more")), "spans")

    cast = read.select(F.explode(F.concat("base", "more")).alias("s")).groupBy("s.kind", "s.votes").count()
    counts = sorted((r.kind, tuple(r.votes), r["count"]) for r in cast.collect())
    weights = train(counts, estimate(counts)).tolist() if counts else [0.0] * (len(KINDS) + 2 * len(LABELERS))
    by_kind = F.array(*[F.lit(w) for w in weights[: len(KINDS)]])

    def accepted(s: Column) -> Column:
        total = F.get(by_kind, s["kind"])
        for j in range(len(LABELERS)):
            yes, no = weights[len(KINDS) + 2 * j: len(KINDS) + 2 * j + 2]
            total = total + F.get(F.array(F.lit(0.0), F.lit(yes), F.lit(no)), F.get(s["votes"], F.lit(j)))
        return total > 0

    def first_of_overlapping(taken: Column) -> Column:
        reach = running(F.transform(taken, lambda s: s["end"]), F.greatest)
        return F.array_compact(F.zip_with(taken, reach, lambda s, r: F.when(r <= s["start"], plain(s))))

    clear = let(F.array_sort(F.filter("more", accepted)), first_of_overlapping)
    return read.select("doc_id", F.transform("base", plain).alias("base"), F.concat(F.transform("base", plain), clear).alias("spans"))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans): counts of base spans, the SHA-256
    of their list, and the list of all spans."""
    found = find_personal_data(documents)
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))

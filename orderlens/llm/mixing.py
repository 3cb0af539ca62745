"""Mix document sources to target weights by entropy balancing.

Every document gets a rate, the number of copies the mix takes on average. Among all rates
that meet the word target of each source, the chosen ones stay closest to the prior rates in
relative entropy. Each is the document's prior rate times an exponential of its size, tilted by one
number per source, which Newton steps on the convex dual find. So a source that must grow repeats
its long documents first, and one that must shrink keeps its short ones. Rates are then rounded
into whole copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.groups import side, stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_DOCS = 1000


def word_count(text: Column) -> Column:
    """The number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_targets(totals: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to rows (source, source_size), one per source.

    Sources in code point order, null last, take the weights in turn and divide ``share`` times all
    words by them. A target stops at ``most`` times its source's words, and what is left over is
    divided among the others in the same way.
    """
    turn = F.expr("row_number() over (order by source asc nulls last)") - 1
    weighted = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("full", F.col("source_size") * most).withColumn("full_at", F.col("full") / F.col("weight"))
    # Raise one common level of words per unit of weight: sources fill up in the order of full_at.
    level = F.expr(
        f"({float(share)}D * sum(source_size) over () - coalesce(sum(full) over (order by full_at, source rows between unbounded preceding and 1 preceding), 0))"
        " / sum(weight) over (order by full_at, source rows between current row and unbounded following)")
    levelled = weighted.withColumn("level", level)
    reached = levelled.withColumn("reached", F.expr("min(case when level <= full_at then struct(full_at, level) end) over ()")["level"])
    return reached.select("source", "source_size", F.least("full", F.coalesce(F.col("reached") * F.col("weight"), F.col("full"))).alias("target"))


def tilted_rate(prior: Column, tilt: Column, size: Column, most: float) -> Column:
    """The rate of a document: at most ``most``, and 0 without a prior rate above 0."""
    return F.when(prior > 0, F.least(F.lit(float(most)), prior * F.exp(F.least(tilt * size, F.lit(100.0))))).otherwise(0.0)


def balance(mass: DataFrame, targets: DataFrame, most: float, tolerance: float = 1e-10) -> DataFrame:
    """Solve the dual: add ``tilt`` to the targets, from rows (source, prior, size, docs).

    Each pass sums the words that the present tilts take and their slope over the whole table, and moves
    all sources at once by a Newton step on the logarithm of the words, which is nearly straight. A step
    that leaves the bracket known so far goes to its middle instead.
    """
    known = mass.where("size > 0 and prior > 0").groupBy("source").agg(F.min("prior").alias("prior"), F.min("size").alias("size"))
    # At these tilts even the smallest documents are taken ``most`` times, or hardly at all.
    high = F.coalesce((F.log(F.lit(float(most)) / F.least("prior", F.lit(float(most)))) + 1e-9) / F.col("size"), F.lit(0.0))
    full = F.col("target") >= F.col("source_size") * most * (1 - 1e-12)
    start = targets.join(known, targets["source"].eqNullSafe(known["source"]), "left").select(
        targets["source"], "source_size", "target", F.when(full, high).otherwise(0.0).alias("tilt"),
        F.coalesce(-50 / F.col("size"), F.lit(0.0)).alias("low"), high.alias("high"))
    tilts = stored(start, "tilts")
    for _ in range(200):
        t, m = tilts.alias("t"), mass.alias("m")
        rate = tilted_rate(F.col("m.prior"), F.col("t.tilt"), F.col("m.size"), most)
        words = F.col("m.size") * F.col("m.docs") * rate
        taken = t.join(m, F.col("t.source").eqNullSafe(F.col("m.source")), "left").groupBy(*[F.col(f"t.{c}") for c in tilts.columns]).agg(
            F.coalesce(F.sum(words), F.lit(0.0)).alias("taken"), F.sum(F.when(rate < most, F.col("m.size") * words)).alias("slope"))
        over = F.col("taken") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") + F.try_divide(F.log(F.try_divide("target", "taken")) * F.col("taken"), F.col("slope"))
        moved = taken.withColumns({"low": low, "high": high, "step": step}).withColumn(
            "next", F.when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step")).otherwise((F.col("low") + F.col("high")) / 2))
        done = (F.abs(F.col("taken") - F.col("target")) <= F.col("target") * tolerance) | (F.col("high") - F.col("low") <= 1e-15 * F.abs("tilt"))
        moved = stored(moved.select("source", "source_size", "target", F.when(done, F.col("tilt")).otherwise(F.col("next")).alias("tilt"), "low", "high", done.alias("done")), "tilts")
        tilts = moved.drop("done")
        if moved.where("not done").isEmpty():
            break
    return tilts.select("source", "source_size", "target", "tilt")


def plan_mix(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: source_size, target, tilt, and ``last_turn`` for :func:`copies`.

    A document's rate leaves a fraction of a copy. Its turn is a uniform number made from its id,
    divided by that fraction; documents take one more copy in the order of turns until the words
    owed to the fractions are reached. Only the turn where this happens is kept per source.
    """
    mass = stored(sizes.groupBy("source", "prior", "size").agg(F.count("*").alias("docs")), "mix-mass")
    totals = mass.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    tilts = balance(mass, word_targets(totals, weights, share, most), most)
    s, t = sizes.alias("s"), side(tilts).alias("t")
    due = s.join(t, F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.source", "size", "draw", tilted_rate(F.col("prior"), F.col("tilt"), F.col("size"), most).alias("rate"))
    due = due.withColumn("part", F.col("rate") - F.floor("rate")).where("part > 1e-9 and size > 0").withColumn("turn", F.col("draw") / F.col("part"))

    counted = due.groupBy("source").agg(F.count("*").alias("docs"), F.sum(F.col("part") * F.col("size")).alias("owed"))
    counted = side(stored(counted, "mix-owed")).alias("c")
    # Rates near 0 give very late turns; these are told apart on a logarithmic scale.
    late = F.when(F.col("turn") > 4, 2 + F.log2("turn")).otherwise(F.col("turn"))
    bucket = F.floor(late * F.ceil(F.col("docs") / BUCKET_DOCS))
    filed = due.alias("d").join(counted, F.col("d.source").eqNullSafe(F.col("c.source"))).select("d.source", "size", "turn", "owed", bucket.alias("bucket"))
    buckets = filed.groupBy("source", "bucket", "owed").agg(F.sum("size").alias("words"))
    buckets = buckets.withColumn("upto", F.expr("sum(words) over (partition by source order by bucket)"))
    edge = stored(buckets.where("upto >= owed and upto - words < owed").select("source", "bucket", (F.col("upto") - F.col("words")).alias("before")), "mix-edges")
    f, e = filed.alias("f"), side(edge).alias("e")
    at_edge = f.join(e, F.col("f.source").eqNullSafe(F.col("e.source")) & (F.col("f.bucket") == F.col("e.bucket"))).select("f.source", "size", "turn", "owed", "before")
    at_edge = at_edge.withColumn("upto", F.col("before") + F.expr("sum(size) over (partition by source order by turn, size rows unbounded preceding)"))
    # The document that crosses the mark is taken if that comes nearer to it than leaving it out.
    last = at_edge.where(F.col("upto") - F.col("size") / 2 <= F.col("owed")).groupBy("source").agg(F.max("turn").alias("last_turn"))
    first = at_edge.groupBy("source").agg(F.min("turn").alias("first_turn"))
    turns = first.alias("a").join(last.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")), "left").select("a.source", "last_turn", "first_turn")
    t, k = tilts.alias("t"), turns.alias("k")
    last_turn = F.coalesce("last_turn", F.col("first_turn") - 1e-12, F.lit(math.inf))
    return stored(t.join(k, F.col("t.source").eqNullSafe(F.col("k.source")), "left").select("t.source", "source_size", "target", "tilt", last_turn.alias("last_turn")), "mix-plan")


def mix_documents(
    documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, prior: Column | None = None,
) -> DataFrame:
    """Add struct ``mix`` to the documents: size, source_size, target, rate, copies and taken (words).

    The mix has ``share`` times the words of all documents. Sources get their parts by ``weights``
    (see :func:`word_targets`), and no document is taken more than ``most`` times, a whole number.
    ``prior`` is the rate a document has before the targets are imposed, 1 by default. A source's words
    miss its target by half a document or less, and equal input gives equal copies.

    A null text or one without words has size 0 and keeps its prior rate. A null source is a source of its own. All columns are
    kept, whatever their names, but one called ``mix`` is replaced. An empty table gives an empty result.
    """
    draw = (F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(2**52)) + 0.5) / float(2**52)
    described = F.struct(F.col("source").alias("source"), word_count(F.col("text")).alias("size"), draw.alias("draw"),
                         (prior if prior is not None else F.lit(1.0)).cast("double").alias("prior"))
    sizes = stored(documents.select(described.alias("d")).select("d.*"), "mix-sizes")
    plan = side(plan_mix(sizes, weights, share, most)).select(F.struct("source", "source_size", "target", "tilt", "last_turn").alias("__plan"))
    joined = documents.withColumn("mix", described).join(plan, F.col("mix.source").eqNullSafe(F.col("__plan.source")), "left")
    rate = tilted_rate(F.col("mix.prior"), F.col("__plan.tilt"), F.col("mix.size"), most)
    part = rate - F.floor(rate)
    extra = (part > 1e-9) & (F.col("mix.draw") / part <= F.col("__plan.last_turn"))
    copies = (F.floor(rate + 1e-9) + F.when(extra & (part < 1 - 1e-9), 1).otherwise(0)).cast("long")
    return joined.withColumn("mix", F.struct(
        "mix.size", F.col("__plan.source_size").alias("source_size"), F.col("__plan.target").alias("target"),
        rate.alias("rate"), copies.alias("copies"), (copies * F.col("mix.size")).alias("taken"))).drop("__plan")

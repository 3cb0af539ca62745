import json

from pyspark.sql import functions as F

from orderlens.operators.coverage import relational_division
from orderlens.plans import baskets
from orderlens.sources.documents import (
    colour_totals_from_csv,
    documents_with_ids,
    read_csv,
    read_documents,
)


def test_multiline_json_export_and_csv_agree(spark, scratch):
    # Made-up colour totals in the two export formats: a JSON array with object ids and
    # the drifted "Quater" field, and a CSV file whose header has a name with a space.
    rows = [("Blue", 1, 3000), ("Blue", 2, 3156), ("Red", 1, 2000), ("Red", 2, 2362)]
    docs = [{"_id": {"$oid": f"{i:024x}"}, "color": c, "Quater": q, "Sold Quantity": n}
            for i, (c, q, n) in enumerate(rows)]
    with open(f"{scratch}/colours.json", "w") as fh:
        json.dump(docs, fh, indent=2)
    with open(f"{scratch}/colours.csv", "w") as fh:
        fh.write("Color,Quarter,Sold Quantity\n" + "".join(f"{c},{q},{n}\n" for c, q, n in rows))
    from_docs = documents_with_ids(read_documents(spark, f"{scratch}/colours.json", multi_line=True))
    assert from_docs.where(F.col("doc_id").isNull()).count() == 0
    from_csv = colour_totals_from_csv(read_csv(spark, f"{scratch}/colours.csv"))
    assert sorted(map(tuple, from_docs.drop("doc_id").collect())) == sorted(map(tuple, from_csv.collect()))
    means = {r[0]: r[1] for r in from_docs.groupBy("color").agg(F.avg("sold_quantity")).collect()}
    assert means == {"Blue": 3078.0, "Red": 2181.0}


def test_relational_division(spark):
    pairs = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("b", 1), ("c", 3)], "k string, p int")
    universe = spark.createDataFrame([(1,), (2,), (2,)], "p int")
    assert [r[0] for r in relational_division(pairs.where("p <= 2"), ["k"], ["p"], universe).collect()] == ["a"]


def test_all_colours_equals_intersection_of_buyers(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = baskets.bought_all_colors(spark, d, colours=("red", "black"), after="2023-01-01")
    red = baskets.bought_all_colors(spark, d, colours=("red",), after="2023-01-01")
    black = baskets.bought_all_colors(spark, d, colours=("black",), after="2023-01-01")
    assert sorted(got.collect()) == sorted(red.intersect(black).collect()) and got.count() > 0


def test_ranks_of_many_equal_rows(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from orderlens.operators.ranking import rank_by_range

    rng = random.Random(1)
    # Half of the rows of a year have one value; others have none.
    rows = [(rng.choice([2023, 2024, None]), rng.choice([5, 5, 5, None, rng.randint(0, 9)]), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "year int, spend int, id int")
    want = df.withColumn("rank", F.rank().over(Window.partitionBy("year").orderBy(F.col("spend").desc_nulls_last())))
    assert sorted(map(str, rank_by_range(df, ["year"], "spend").collect())) == sorted(map(str, want.collect()))

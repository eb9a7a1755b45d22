"""Operators checked against brute force on small made-up tables."""

import random
from collections import Counter

from pyspark.sql import functions as F

from linetally.operators.joins import (
    join_broadcast_lookup,
    join_distinct_sales,
    join_sorted_sales,
    lookup_join,
)
from linetally.operators.keyed import customer_lookup, last_per_key, union_tagged
from linetally.operators.ordering import secondary_sort, top_k, with_position
from linetally.operators.sketches import approx_quantiles, heavy_hitters


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_with_position_matches_sorted_order(spark):
    rng = random.Random(7)
    rows = [(f"w{i:04d}", rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "word string, cnt long").repartition(13)
    got = with_position(df, [F.col("cnt").desc(), F.col("word").asc()], "pos")
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    result = sorted((r.pos, r.word, r.cnt) for r in got.collect())
    assert result == [(i + 1, w, c) for i, (w, c) in enumerate(want)]


def test_top_k_keeps_first_k_and_all_when_fewer(spark):
    rows = [("b", 3), ("a", 3), ("c", 9), ("", 3), ("d", 1)]
    df = spark.createDataFrame(rows, "k string, n long").repartition(3)
    order = [F.col("n").desc(), F.col("k").asc()]
    got = [(r.rank, r.k, r.n) for r in top_k(df, order, 3).orderBy("rank").collect()]
    assert got == [(1, "c", 9), (2, "", 3), (3, "a", 3)]
    assert top_k(df, order, 10).count() == 5


def test_secondary_sort_layout(spark):
    rng = random.Random(3)
    # A hot key 7 with a third of the rows, plus odd amounts.
    rows = [(7, float(rng.randint(-5, 50)), "t") for _ in range(300)]
    rows += [(rng.randint(1, 60), float(rng.randint(-5, 50)), str(rng.randint(0, 9))) for _ in range(600)]
    df = spark.createDataFrame(rows, "id long, amount double, amount_text string").repartition(7)
    laid = secondary_sort(df, "id", "amount", "amount_text")
    parts = laid.rdd.glom().collect()
    seen = {}
    for p, part in enumerate(parts):
        keys = [(r.id, r.amount, r.amount_text) for r in part]
        assert keys == sorted(keys)
        for r in part:
            assert seen.setdefault(r.id, p) == p
    assert sum(len(p) for p in parts) == len(rows)


def test_last_per_key_and_lookup(spark):
    # Made-up customer lines with repeated ids.
    rows = [
        (1, "b-01.tsv", 2, "Old"),
        (1, "b-02.tsv", 1, "New"),
        (2, "b-01.tsv", 5, "X"),
        (2, "b-01.tsv", 9, "Y"),
        (3, "b-01.tsv", 1, "Same"),
        (3, "b-01.tsv", 1, "Same"),
    ]
    df = spark.createDataFrame(rows, "id long, file_name string, line_no long, name string")
    got = dict(customer_lookup(df).collect())
    assert got == {1: "New", 2: "Y", 3: "Same"}
    alt = dict(last_per_key(df, "id", "name", ["line_no"]).collect())
    assert alt[1] == "Old"


def _join_inputs(spark):
    # Made-up users and purchases with the edge cases of each join.
    users = spark.createDataFrame(
        [
            (1, "f", 1, "Ann"),
            (2, "f", 2, "Bob"),
            (3, "f", 3, "Cy"),
            (4, "f", 4, "Old"),
            (4, "f", 5, "New"),
            (5, "f", 6, "Ann"),
        ],
        "id long, file_name string, line_no long, name string",
    )
    sales = spark.createDataFrame(
        [
            (10, 1, 10.5, "10.50"),
            (11, 1, 10.5, "10.5"),
            (12, 1, 9.0, "9"),
            (13, 2, -5.0, "-5"),
            (14, 2, 7.0, "7"),
            (15, 4, 3.0, "3"),
            (16, 5, 9.0, "9"),
            (17, 5, 1e7, "1e7"),
            (18, 9, 1.0, "1"),
            (19, 9, 2.0, "2"),
        ],
        "line_id long, id long, amount double, amount_text string",
    )
    return customer_lookup(users), sales


def test_three_joins_edge_cases(spark):
    lookup, sales = _join_inputs(spark)
    distinct = sorted(tuple(r) for r in join_distinct_sales(sales, lookup).collect())
    assert distinct == [
        (1, "Ann", 9.0), (1, "Ann", 10.5), (2, "Bob", -5.0), (2, "Bob", 7.0),
        (4, "New", 3.0), (5, "Ann", 9.0), (5, "Ann", 1e7), (9, "", 1.0), (9, "", 2.0),
    ]
    sorted_rows = sorted(
        (r.line_id, r.name, r.amount_text) for r in join_sorted_sales(sales, lookup).collect()
    )
    assert [r[0] for r in sorted_rows] == [10, 11, 12, 13, 14, 15, 16, 17]
    assert dict((r[0], r[1]) for r in sorted_rows)[15] == "New"
    named = {r.line_id: r.name for r in join_broadcast_lookup(sales, lookup).collect()}
    assert len(named) == 10 and named[18] == "NotName" and named[15] == "New"


def test_join_strategies_in_plans(spark):
    lookup, sales = _join_inputs(spark)
    assert "SortMergeJoin" in plan_text(join_sorted_sales(sales, lookup))
    assert "BroadcastHashJoin" in plan_text(join_broadcast_lookup(sales, lookup))
    for df in (join_sorted_sales(sales, lookup), join_broadcast_lookup(sales, lookup)):
        assert "PythonUDF" not in plan_text(df) and "BatchEvalPython" not in plan_text(df)


def test_lookup_over_limit_is_not_broadcast(spark):
    lookup, sales = _join_inputs(spark)
    prev = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    prev_aqe = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup_join(sales, lookup, "id", "left", limit=0)
        assert "BroadcastHashJoin" not in plan_text(joined)
        assert joined.count() == 10
        small = lookup_join(sales, lookup, "id", "left")
        assert "BroadcastHashJoin" in plan_text(small)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", prev)
        if prev_aqe is None:
            spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        else:
            spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", prev_aqe)


def test_union_tagged_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id long, name string")
    b = spark.createDataFrame([(1, 2.0)], "id long, amount double")
    rows = sorted(tuple(r) for r in union_tagged({"name": a, "sale": b}).collect())
    assert rows == [("name", 1, "x", None), ("name", 1, "x", None), ("sale", 1, None, 2.0)]


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    keys = ["hot"] * 3000 + ["warm"] * 150 + ["cool"] * 60
    keys += [f"k{rng.randint(0, 4000)}" for _ in range(6790)]
    rng.shuffle(keys)
    n = len(keys)
    df = spark.createDataFrame([(k,) for k in keys], "client string").repartition(5)
    capacity = 200
    got = {r.client: r.cnt for r in heavy_hitters(df, "client", 0.0075, capacity).collect()}
    exact = Counter(keys)
    err = n / (capacity + 1)
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert exact[key] - err <= est <= exact[key]


def test_approx_quantiles_rank_error(spark):
    rng = random.Random(5)
    vals = [round(rng.uniform(-50, 500), 2) for _ in range(5000)] + [7.0] * 2000
    df = spark.createDataFrame([(v,) for v in vals], "amount double").repartition(4)
    got = {r.quantile: r.amount for r in approx_quantiles(df, "amount", [0.5, 0.9, 0.99]).collect()}
    n = len(vals)
    for q, v in got.items():
        below = sum(1 for x in vals if x < v)
        at_or_below = sum(1 for x in vals if x <= v)
        assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n
        assert v in vals


def test_hot_customer_partition_is_split_in_sort_merge_join(spark):
    # Made-up purchases where one customer holds most of the rows.
    rows = [(i, 7 if i % 4 else i % 50, float(i % 97), "x") for i in range(40000)]
    sales = spark.createDataFrame(rows, "line_id long, id long, amount double, amount_text string")
    lookup = spark.createDataFrame([(i, f"n{i}") for i in range(50)], "id long, name string")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = join_sorted_sales(sales, lookup)
        assert len(joined.collect()) == 40000
        final = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in final and "skew=true" in final
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_with_position_under_coalesced_range_partitions(spark):
    rng = random.Random(21)
    rows = [(f"k{i:05d}", rng.randint(0, 9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, n long").repartition(17)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        got = with_position(df, [F.col("n").asc(), F.col("k").desc()], "p").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    want = sorted(rows, key=lambda r: (r[1], [-ord(c) for c in r[0]]))
    assert sorted((r.p, r.k, r.n) for r in got) == [(i + 1, k, n) for i, (k, n) in enumerate(want)]


def test_customer_lookup_matches_brute_force(spark):
    rng = random.Random(17)
    # Made-up customer rows: repeated ids across files and lines.
    rows = [
        (rng.randint(1, 40), f"customers/node{rng.randint(0, 2):04d}/batch-{rng.randint(1, 12):02d}.tsv",
         rng.randint(1, 50), rng.choice(["Ann", "ann", " Ann", "Bob", "", "Cy Premium"]))
        for _ in range(2000)
    ]
    rows = list({(r[0], r[1], r[2]): r for r in rows}.values())
    df = spark.createDataFrame(rows, "id long, file_name string, line_no long, name string").repartition(6)
    want = {}
    for ident, file_name, line_no, name in rows:
        best = want.get(ident)
        if best is None or (file_name.encode(), line_no) > (best[0].encode(), best[1]):
            want[ident] = (file_name, line_no, name)
    assert dict(customer_lookup(df).collect()) == {k: v[2] for k, v in want.items()}

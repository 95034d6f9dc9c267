"""Operators on small hand-built rows, against brute-force Python."""

import decimal
import random

import pytest
from pyspark.sql import functions as F

from pubshare.functions import days
from pubshare.operators import ranges
from pubshare.operators.combine import compare_snapshots, top_n_per_group
from pubshare.operators.graph import connected_components
from pubshare.operators.history import as_of, changes, longest_streaks, runs_of_equal
from pubshare.operators.ranking import PIECE, ordered_positions, tag_pieces


def _brute_positions(rows, descending):
    out = {}
    groups = {}
    for g, user, v in rows:
        groups.setdefault(g, []).append((user, v))
    for g, items in groups.items():
        items.sort(key=lambda t: ((-t[1] if descending else t[1]), t[0]))
        total = sum(v for _, v in items)
        before = decimal.Decimal(0)
        for i, (user, v) in enumerate(items):
            better = sum(1 for _, w in items if (w > v if descending else w < v))
            out[(g, user)] = (i + 1, better + 1, before, len(items), total)
            before += v
    return out


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("ranges", [1, 4, 64])
def test_ordered_positions_exact_with_hot_ties(spark, descending, ranges):
    rnd = random.Random(5)
    rows = []
    for user in range(300):
        # A third of one group shares a single value; NULL group keys form a group.
        g = None if user % 7 == 0 else f"g{user % 3}"
        v = decimal.Decimal("1.00") if user % 3 == 0 else decimal.Decimal(rnd.randint(-500, 5000)) / 100
        rows.append((g, user, v))
    df = spark.createDataFrame(rows, "g string, user_id long, amount decimal(18,2)")
    got = {(r["g"], r["user_id"]): (r["pos"], r["rank"], r["before"], r["group_rows"], r["group_total"])
           for r in ordered_positions(df, ["g"], "amount", "user_id", descending, ranges).collect()}
    assert got == _brute_positions(rows, descending)


def test_hot_value_is_sliced_across_pieces(spark):
    # Half of the group holds one value; the other half is spread out.
    rows = [("d", user, decimal.Decimal("7.00") if user % 2 else decimal.Decimal(user)) for user in range(400)]
    df = spark.createDataFrame(rows, "g string, user_id long, amount decimal(18,2)")
    pieces = tag_pieces(df, ["g"], "amount", "user_id", True, 8).where("amount = 7") \
        .groupBy(*PIECE).count().collect()
    assert len(pieces) > 1 and max(r["count"] for r in pieces) < 150
    got = {(r["g"], r["user_id"]): (r["pos"], r["rank"], r["before"], r["group_rows"], r["group_total"])
           for r in ordered_positions(df, ["g"], "amount", "user_id", True, 8).collect()}
    assert got == _brute_positions(rows, True)


@pytest.mark.parametrize("descending", [True, False])
def test_values_equal_as_doubles_stay_exact(spark, descending):
    # Two amounts that differ by one cent but share a double fill the same
    # range; the rows must not be sliced by account as if they were tied.
    big = decimal.Decimal("12345678901234567.01")
    rows = [("d", user, big + decimal.Decimal("0.01") * (user % 2)) for user in range(60)] + \
        [("d", 100 + user, decimal.Decimal(user)) for user in range(20)]
    df = spark.createDataFrame(rows, "g string, user_id long, amount decimal(38,2)")
    got = {(r["g"], r["user_id"]): (r["pos"], r["rank"], r["before"], r["group_rows"], r["group_total"])
           for r in ordered_positions(df, ["g"], "amount", "user_id", descending, 4).collect()}
    assert got == _brute_positions(rows, descending)


def test_connected_components_chain_and_hub(spark):
    # Accounts 1-2-3-4 chained through identities, 10..40 sharing one hub, 99 alone.
    links = [("a", 1), ("a", 2), ("b", 2), ("b", 3), ("c", 3), ("c", 4),
             *[("hub", m) for m in (10, 20, 30, 40)], ("solo", 99), ("a", 1)]
    df = spark.createDataFrame(links, "identity string, member long")
    got = {r["member"]: r["component"] for r in connected_components(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 20: 10, 30: 10, 40: 10, 99: 99}


def test_runs_and_changes_treat_null_as_a_value(spark):
    rows = [(1, "20240101", "2"), (1, "20240102", "2"), (1, "20240105", None), (1, "20240106", None),
            (1, "20240107", "3"), (2, "20240101", None)]
    df = spark.createDataFrame(rows, "user_id long, dt string, audit_status string")
    runs = sorted(tuple(r) for r in runs_of_equal(df, "user_id", "dt", "audit_status")
                  .select("user_id", "first", "last", "rows").collect())
    assert runs == [(1, "20240101", "20240102", 2), (1, "20240105", "20240106", 2),
                    (1, "20240107", "20240107", 1), (2, "20240101", "20240101", 1)]
    moved = sorted((r["dt"], r["_from"], r["_to"]) for r in changes(df, "user_id", "dt", "audit_status").collect())
    assert moved == [("20240105", "2", None), ("20240107", None, "3")]


def test_longest_streak_prefers_earliest(spark):
    rows = [(1, d) for d in ("20240101", "20240102", "20240105", "20240106", "20240110")] + \
           [(2, d) for d in ("20240228", "20240229", "20240301")]
    df = spark.createDataFrame(rows, "user_id long, dt string")
    got = {r["user_id"]: (r["longest_streak"], r["streak_start"]) for r in longest_streaks(df, "user_id").collect()}
    assert got == {1: (2, "20240101"), 2: (3, "20240228")}


def test_as_of_includes_same_day_and_keeps_null_state(spark):
    facts = spark.createDataFrame([(1, "20240103"), (1, "20240105"), (1, "20240101"), (2, "20240102")],
                                  "user_id long, dt string")
    states = spark.createDataFrame([(1, "20240102", "2"), (1, "20240105", None)],
                                   "user_id long, dt string, audit_status string")
    got = sorted(tuple(r) for r in as_of(facts, states, "user_id", "dt", ["audit_status"], "status_dt").collect())
    assert got == [(1, "20240101", None, None), (1, "20240103", "20240102", "2"),
                   (1, "20240105", "20240105", None), (2, "20240102", None, None)]


def test_top_n_breaks_ties_by_key(spark):
    rows = [("d", u, decimal.Decimal(v)) for u, v in [(5, 3), (4, 3), (3, 2), (2, 1), (1, 1)]]
    df = spark.createDataFrame(rows, "dt string, user_id long, amount decimal(18,2)")
    got = [(r["rank"], r["user_id"]) for r in top_n_per_group(
        df, ["dt"], [F.desc("amount"), F.asc("user_id")], 3).orderBy("rank").collect()]
    assert got == [(1, 4), (2, 5), (3, 3)]


def test_snapshot_pairs_fan_out_and_skip_null_keys(spark):
    cur = spark.createDataFrame([("p", 1, 10), ("p", 2, 20), (None, 3, 5)], "passport string, level int, amount int")
    old = spark.createDataFrame([("p", 1, 1), ("p", 9, 2), (None, 3, 0)], "passport string, level int, amount int")
    pairs = compare_snapshots(cur, old, "passport", {"amount": "amount_sub"}, carry=["passport", "level"])
    assert sorted((r["level"], r["amount_sub"]) for r in pairs.collect()) == [(1, 8), (1, 9), (2, 18), (2, 19)]


def test_long_chain_is_one_component(spark, monkeypatch):
    import random
    from pyspark.sql import DataFrame
    from pubshare.operators.graph import connected_components
    order, rounds, real = list(range(2000)), [], DataFrame.checkpoint
    random.Random(4).shuffle(order)
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, eager=True: (rounds.append(1), real(self, eager))[1])
    links = [(k, m) for k, pair in enumerate(zip(order, order[1:])) for m in pair]
    found = connected_components(spark.createDataFrame(links, "identity long, member long"))
    assert found.select("component").distinct().collect() == [(0,)] and found.count() == 2000
    assert len(rounds) < 30


def test_tiny_sampling_rates(spark):
    import pytest
    from pubshare.plans.estimates import sampled_revenue_estimate
    revenue = spark.createDataFrame([], "record_id long, dt string, amount decimal(18,2)")
    with pytest.raises(ValueError):
        sampled_revenue_estimate(revenue, 1e-20)


def test_distinct_counts_over_ranges_match_brute_force(spark):
    draw = random.Random(2)
    day_keys = days.day_range("20240227", "20240312")
    rows = sorted({(draw.randint(1, 40), draw.choice(day_keys)) for _ in range(150)})
    odd = {row: draw.random() < 0.5 for row in rows}
    presence = spark.createDataFrame([(*row, is_odd) for row, is_odd in odd.items()], "who long, dt string, odd boolean")
    asked = [(a, b) for a in day_keys for b in day_keys if a <= b] + [("20230101", "20230102")]
    returned = ranges.returns(presence, "who", {"all": F.lit(True), "some": F.col("odd")})
    got = ranges.distinct_in_ranges(returned, spark.createDataFrame(asked + asked[:3], "from_dt string, to_dt string"), ["all", "some"])
    assert sorted(map(tuple, got.collect())) == sorted(
        (a, b, len({w for w, d in rows if a <= d <= b}), len({w for (w, d), o in odd.items() if o and a <= d <= b})) for a, b in asked)

"""Operators against brute-force Python on small rows built here (with nulls, ties and a hot group; all made up for the tests)."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekwise.operators import profile, quantiles, ranking, reshape, selection, stats


def interp(values, p):
    return float(np.quantile(np.array(sorted(values), dtype=float), p, method="linear"))


def test_exact_quantiles_match_numpy_with_hot_group_and_nulls(spark):
    rng = random.Random(3)
    rows = [("hot", rng.randint(0, 50)) for _ in range(3000)]
    rows += [("small", v) for v in [5, 1, 1, 9]] + [("single", 7), ("nulls", None), ("small", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r for r in quantiles.exact_quantiles(df, ["g"], "v", {"Q1": 0.25, "MED": 0.5, "P90": 0.9}).collect()}
    for g in ["hot", "small", "single"]:
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g].N == len(vals)
        assert got[g].Q1 == pytest.approx(interp(vals, 0.25))
        assert got[g].MED == pytest.approx(statistics.median(vals))
        assert got[g].P90 == pytest.approx(interp(vals, 0.9))
    assert "nulls" not in got


def test_five_number_summary_global(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    r = quantiles.five_number_summary(df, [], "v").first()
    assert (r.N, r.MIN, r.MAX) == (8, 1.0, 9.0)
    assert r.MEDIAN == pytest.approx(statistics.median(vals))
    assert r.MEAN == pytest.approx(sum(vals) / 8)


def test_histogram_bins_and_edges(spark):
    vals = [-1.0, 0.0, 99.99, 100.0, 1999.99, 2000.0, 5000.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = {r.BIN: (r.BIN_LO, r.BIN_HI, r.LINES) for r in stats.equal_width_histogram(df, "v", 0, 2000, 20).collect()}
    assert got == {0: (None, 0.0, 1), 1: (0.0, 100.0, 2), 2: (100.0, 200.0, 1), 20: (1900.0, 2000.0, 1), 21: (2000.0, None, 2)}
    assert sum(x[2] for x in got.values()) == 7


def test_linear_fit_matches_numpy(spark):
    rng = random.Random(1)
    pts = [(x, 2.5 * x + 4 + rng.gauss(0, 3)) for x in range(30)]
    df = spark.createDataFrame([("a", float(x), y) for x, y in pts] + [("one", 1.0, 2.0), ("flat", 1.0, 5.0), ("flat", 2.0, 5.0)], "k string, x double, y double")
    got = {r.k: r for r in stats.linear_fit(df, ["k"], "x", "y").collect()}
    xs, ys = np.array([p[0] for p in pts], float), np.array([p[1] for p in pts], float)
    slope, intercept = np.polyfit(xs, ys, 1)
    r = np.corrcoef(xs, ys)[0, 1]
    n = len(xs)
    sxx = ((xs - xs.mean()) ** 2).sum()
    resid = ys - (slope * xs + intercept)
    stderr = np.sqrt((resid ** 2).sum() / (n - 2) / sxx)
    a = got["a"]
    assert a.SLOPE == pytest.approx(slope) and a.INTERCEPT == pytest.approx(intercept)
    assert a.R == pytest.approx(r) and a.R2 == pytest.approx(r * r)
    assert a.STDERR == pytest.approx(stderr)
    assert a.INTERCEPT_STDERR == pytest.approx(stderr * np.sqrt((xs ** 2).mean()))
    assert a.FIT_MIN == pytest.approx(intercept) and a.FIT_MAX == pytest.approx(slope * 29 + intercept)
    assert got["one"].SLOPE is None and got["one"].N == 1
    assert got["flat"].SLOPE == 0.0 and got["flat"].R is None


def test_top_and_bottom_positions(spark):
    df = spark.createDataFrame([(f"p{i}", float(i % 7)) for i in range(25)], "k string, t double")
    order = [("t", False), ("k", True)]
    out = ranking.top_and_bottom(df, order, 3, rank_from_each_end=False).collect()
    everything = sorted(((-r.t, r.k) for r in df.collect()))
    top = [(r.RANK, r.k) for r in out if r.END == "top"]
    bottom = sorted((r.RANK, r.k) for r in out if r.END == "bottom")
    assert sorted(top) == [(i + 1, everything[i][1]) for i in range(3)]
    assert bottom == [(i + 1, everything[i][1]) for i in range(22, 25)]
    ends = ranking.top_and_bottom(df, order, 3, rank_from_each_end=True).collect()
    assert sorted((r.RANK, r.k) for r in ends if r.END == "bottom") == [(1, everything[24][1]), (2, everything[23][1]), (3, everything[22][1])]


def test_top_n_per_group_keeps_n_rows(spark):
    df = spark.createDataFrame([("a", i) for i in range(100)] + [("b", 1)], "g string, v int")
    out = ranking.top_n_per_group(df, ["g"], [F.col("v").desc()], 5).collect()
    assert sorted((r.g, r.v) for r in out) == [("a", v) for v in range(95, 100)] + [("b", 1)]


def test_pivot_then_unpivot_round_trip(spark):
    rows = [("x", "a", 1), ("x", "b", 2), ("y", "a", 3)]
    df = spark.createDataFrame(rows, "k string, c string, v int")
    wide = reshape.pivot(df, ["k"], "c", ["a", "b"], F.first("v"))
    back = reshape.unpivot_columns(wide, ["k"], ["a", "b"], "c", "v", drop_nulls=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_record_view_keeps_order_and_text(spark):
    df = spark.createDataFrame([(7, 1.5, None, True)], "id bigint, price double, name string, ok boolean")
    got = [tuple(r) for r in reshape.record_view(df).collect()]
    assert got == [(1, "id", "7"), (2, "price", "1.5"), (3, "name", None), (4, "ok", "true")]


def test_selection_all_means_no_condition_but_drops_nulls(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "s string")
    assert df.transform(lambda d: selection.apply_selection(d, {"s": ["ALL", "a"]})).count() == 2
    assert selection.apply_selection(df, {"s": ["a"]}).count() == 1
    assert selection.apply_selection(df, {"s": None}, require_present=False).count() == 3


def test_domain_violations_one_row_per_bad_cell(spark):
    df = spark.createDataFrame([(1, "Baby", "XL"), (2, "old", "Small"), (3, None, None), (3, None, None)], "id bigint, age string, size string")
    got = sorted(tuple(r) for r in selection.domain_violations(df, "id", {"age": ["Baby"], "size": ["Small"]}).collect())
    assert got == [(1, "size", "XL"), (2, "age", "old")]


def test_null_and_value_profiles(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (2, "")], "a int, b string")
    nulls = {r.COLUMN: (r.NULLS, r.PCT) for r in profile.null_profile(df).collect()}
    assert nulls == {"a": (0, 0.0), "b": (1, 33.33)}
    values = {(r.COLUMN, r.VALUE): r.COUNT for r in profile.value_profile(df).collect()}
    assert values == {("a", "1"): 1, ("a", "2"): 2, ("b", None): 1, ("b", "x"): 1, ("b", ""): 1}


def test_frame_steps(spark):
    from weekwise.operators import frames

    df = spark.createDataFrame([("a", 1, 10.0), ("a", 2, 12.0), ("a", 3, None), ("b", 1, 0.0), ("b", 2, 5.0)], "s string, t int, v double")
    got = {(r.s, r.t): r for r in frames.percent_change(frames.first_difference(df, ["s"], "t", "v"), ["s"], "t", "v").collect()}
    assert got[("a", 1)].DIFF is None and got[("a", 2)].DIFF == 2.0 and got[("a", 2)].PCT_CHANGE == pytest.approx(20.0)
    assert got[("b", 2)].PCT_CHANGE is None  # previous value 0
    base = {(r.s, r.t): (r.DIFF, r.PCT) for r in frames.baseline_change(df, ["s"], "t", "v").collect()}
    assert base[("a", 2)] == (2.0, pytest.approx(20.0)) and base[("b", 2)] == (5.0, None)
    run = {(r.s, r.t): r.CUMULATIVE for r in frames.running_sum(df, ["s"], "t", "v").collect()}
    assert run[("a", 3)] == 22.0 and run[("b", 2)] == 5.0
    assert frames.rename_columns(df, frames.upper_snake).columns == ["S", "T", "V"]
    with pytest.raises(ValueError):
        frames.rename_columns(df, lambda c: "x")
    assert frames.lookup_value(df, "v", 12.0, "t") == 2
    with pytest.raises(LookupError):
        frames.lookup_value(df, "s", "a", "t")


def test_mode_counts_and_lists(spark):
    from weekwise.operators import frames

    df = spark.createDataFrame([("g", "Adult"), ("g", "Baby"), ("g", "Adult"), ("g", "Baby"), ("h", None), ("h", "Senior")], "k string, age string")
    got = {r.k: r.MODE for r in frames.mode(df, ["k"], "age", order=["Baby", "Young", "Adult", "Senior"]).collect()}
    assert got == {"g": "Baby", "h": "Senior"}
    reps = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id int")
    flags = sorted(tuple(r) for r in frames.flag_repeats(reps, ["id"]).collect() if r.id is not None)
    assert flags == [(1, 2), (1, 2), (2, 1)]
    assert [r.COPIES for r in frames.flag_repeats(reps, ["id"]).collect() if r.id is None] == [1]
    coc = {r.N: r.KEYS for r in frames.count_of_counts(spark.createDataFrame([("o", 1), ("o", 2), ("o", 2), ("p", 3)], "k string, i int"), "k", "i", "N", "KEYS").collect()}
    assert coc == {2: 1, 1: 1}
    lists = {r.ITEM: (r.KEYS, r.KEYS_COUNT) for r in frames.invert_lists(
        spark.createDataFrame([("p1", "Chile, Peru"), ("p2", "Peru")], "k string, c string"), "k", "c", ",", "ITEM", "KEYS").collect()}
    assert lists == {"Chile": (["p1"], 1), "Peru": (["p1", "p2"], 2)}
    pace = spark.createDataFrame([("7:30",), ("bad",)], "p string").select(frames.parse_pace_minutes("p")).collect()
    assert [r[0] for r in pace] == [7.5, None]


def test_narrowed_quantiles_match_numpy_on_large_distinct_groups(spark):
    rng = random.Random(5)
    rows = [("a", rng.random() * 1000) for _ in range(40_000)] + [("b", float(v)) for v in [3, 1, 2]] + [("b", None)]
    rows += [("c", 7.0)] + [("d", 1.0)] * 500 + [("d", 2.0)] * 10
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"MIN": 0.0, "Q1": 0.25, "MED": 0.5, "Q3": 0.75, "MAX": 1.0}
    got = {r.g: r for r in quantiles.exact_quantiles_narrowed(df, ["g"], "v", probs, accuracy=1000).collect()}
    for g in "abcd":
        vals = [v for k, v in rows if k == g and v is not None]
        for name, p in probs.items():
            assert getattr(got[g], name) == pytest.approx(interp(vals, p)), (g, name)
        assert got[g].N == len(vals)


def test_grid_value_counts_types_and_stage_totals(spark):
    from pyspark.sql import Observation
    from pyspark.sql import types as T

    from weekwise.operators import frames

    df = spark.createDataFrame([("x", "A", 1.0), ("x", "B", 2.0), ("y", "A", 3.0), ("y", "A", None)], "r string, c string, v double")
    got = {r.r: (r.A, r.B) for r in frames.grid(df, "r", "c", "v", ["A", "B"]).collect()}
    assert got == {"x": (1.0, 2.0), "y": (3.0, None)}
    assert [tuple(r) for r in frames.value_counts(df, "c").collect()] == [("A", 3), ("B", 1)]
    assert frames.columns_of_type(df, T.DoubleType) == ["v"]
    obs = Observation("stage")
    frames.stage_totals(df, obs, "read", "v").write.format("noop").mode("overwrite").save()
    assert obs.get == {"read_rows": 4, "read_sum": 6.0}


def test_first_words_and_flag_counts(spark):
    from weekwise.functions import numbers, text

    df = spark.createDataFrame([("one two three four", 25.0, None), ("solo", 10.0, 600.0)], "t string, fat double, sodium double")
    got = [tuple(r) for r in df.select(text.first_words("t", 2), numbers.count_true(df.fat > 20, df.sodium > 500)).collect()]
    assert got == [("one two", 1), ("solo", 1)]


def test_rank_all_by_ranges_matches_python_order(spark):
    rng = random.Random(4)
    rows = [(f"k{i:04d}", rng.choice([None, *range(40)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, n bigint")
    for ascending in (True, False):
        got = {r.k: r.RANK for r in ranking.rank_all(df, [("n", ascending), ("k", True)], buckets=8).collect()}
        present = sorted((r for r in rows if r[1] is not None), key=lambda r: (r[1] if ascending else -r[1], r[0]))
        expected = present + sorted(r for r in rows if r[1] is None)
        assert [got[k] for k, _ in expected] == list(range(1, len(rows) + 1))


def test_rank_by_position_orders_floats_text_and_nulls(spark):
    rows = [(x, f"k{i % 7}", i) for i, x in enumerate([0.5, -2.0, None, 0.5, 1e300, 0.25, None] * 40)]
    df = spark.createDataFrame(rows, "x double, k string, i int").repartition(6)
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1], r[2]))
    got = {r.i: r.RANK for r in ranking.rank_all(df, [("x", False), ("k", True), ("i", True)]).collect()}
    assert got == {r[2]: n for n, r in enumerate(order, 1)}
    assert ranking.rank_by_position(df.limit(0), [("x", True)]).count() == 0


def test_narrowed_quantiles_with_values_that_most_rows_share(spark):
    rng = np.random.default_rng(4)
    values = {"a": np.where(rng.random(20_000) < 0.8, 7.0, rng.normal(size=20_000)), "b": np.array([1.0, 1.0, 2.0]), "c": np.full(5000, -3.5)}
    df = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs] + [("a", None), ("d", None)], "g string, v double")
    probs = {"MIN": 0.0, "Q1": 0.25, "MED": 0.5, "Q9": 0.9, "MAX": 1.0}
    got = {r.g: r for r in quantiles.exact_quantiles_narrowed(df, ["g"], "v", probs, accuracy=500).collect()}
    assert set(got) == set(values)
    for g, vs in values.items():
        assert [got[g][name] for name in probs] == pytest.approx([interp(vs, p) for p in probs.values()]) and got[g].N == len(vs)


def test_medians_outside_match_numpy(spark):
    rng = np.random.default_rng(6)
    groups = rng.choice(list("aaaaaabcde"), 3000)
    values = np.where(groups == "a", 5.0, rng.integers(0, 900, 3000) / 4)
    df = spark.createDataFrame([(str(g), float(v)) for g, v in zip(groups, values, strict=True)] + [("a", None)], "g string, v double")
    got = {r.g: r.OUT for r in quantiles.medians_outside(df, "g", "v", "OUT").collect()}
    assert got == {g: float(np.median(values[groups != g])) for g in "abcde"}
    assert quantiles.medians_outside(df.where("g = 'b'"), "g", "v").count() == 0


def test_transposing_twice_gives_the_table_back(spark):
    df = spark.createDataFrame([("x", 1, None), ("y", 3, 4), ("z", 5, 6)], "name string, p int, q int")
    turned = reshape.transpose(df, "name")
    assert turned.columns == ["ITEM", "x", "y", "z"] and {tuple(r) for r in turned.collect()} == {("p", 1, 3, 5), ("q", None, 4, 6)}
    assert {tuple(r) for r in reshape.transpose(turned, "ITEM", item_col="name").select(*df.columns).collect()} == {tuple(r) for r in df.collect()}
    mixed = reshape.transpose(df.withColumn("q", df.q.cast("string")), "name")
    assert dict(mixed.dtypes)["x"] == "string"


def test_transpose_refuses_names_that_cannot_be_columns(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), (None, 3)], "name string, p int")
    for bad, limit in [(df, 10), (df.where("name is null"), 10), (df, 1)]:
        with pytest.raises(ValueError):
            reshape.transpose(bad, "name", max_columns=limit)
    with pytest.raises(Exception, match="repeats a value"):
        reshape.transpose(df, "name", names=["x"]).collect()

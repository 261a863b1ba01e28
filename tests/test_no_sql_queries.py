"""Queries without a reference SQL statement, checked by brute force in pandas or by their laws."""

import numpy as np
import pandas as pd
import pytest

from weekwise.plans import athletes, dogs, grocery, lockers, ports, survey


def raw(sf, name):
    return pd.read_parquet(f"{sf}/{name}.parquet")


@pytest.fixture(params=["sf", "odd_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_doors_estimate_within_five_percent(spark, data):
    sf = data
    exact = raw(sf, "locker_rentals").drop_duplicates(["borough", "locker_name", "locker_box_door"]).groupby("borough").size()
    got = {r.BOROUGH: r.DOORS_EST for r in lockers.distinct_doors_approx(spark, sf).collect()}
    assert set(got) == set(exact.index)
    for b, n in exact.items():
        assert abs(got[b] - n) <= 0.05 * n


def test_distinct_names_estimate_within_five_percent(spark, data):
    sf = data
    clean = dogs.dog_clean_cache(spark, sf).toPandas()
    exact = clean.groupby("CONTACT_STATE").NAME.nunique()
    got = {r.CONTACT_STATE: r.NAMES_EST for r in dogs.distinct_names_approx(spark, sf).collect()}
    for s, n in exact.items():
        assert abs(got[s] - n) <= 0.05 * n


def _rank_fraction_ok(values, estimate, p, tol=0.01):
    v = np.sort(np.asarray(values))
    n = len(v)
    lo = np.searchsorted(v, estimate, side="left") / n
    hi = np.searchsorted(v, estimate, side="right") / n
    return lo - tol <= p <= hi + tol


def test_port_value_quantiles_have_rank_error_below_one_percent(spark, data):
    sf = data
    df = raw(sf, "port_crossings")
    df = df[df.value.notna() & (df.value > 0)]
    for r in ports.value_quantiles_approx(spark, sf).collect():
        vals = df[df.measure == r.MEASURE].value.to_numpy()
        for p, est in [(0.5, r.P50), (0.9, r.P90), (0.99, r.P99)]:
            assert _rank_fraction_ok(vals, est, p)


def test_athlete_median_estimate_rank_error(spark, data):
    sf = data
    df = raw(sf, "athlete_seasons")
    df = df[(~df.dnp) & df["rank"].notna()]
    for r in athletes.median_rank_approx(spark, sf).collect():
        assert _rank_fraction_ok(df[df.league.str.upper() == r.LEAGUE_ABBR]["rank"].to_numpy(), r.MEDIAN_EST, 0.5)


def test_random_sample_is_reproducible_and_drawn_from_the_table(spark, sf):
    a = dogs.random_sample(spark, sf, n=10, seed=11).collect()
    b = dogs.random_sample(spark, sf, n=10, seed=11).collect()
    c = dogs.random_sample(spark, sf, n=10, seed=12).collect()
    assert len(a) == 10 and [tuple(r) for r in a] == [tuple(r) for r in b]
    assert [tuple(r) for r in a] != [tuple(r) for r in c]
    ids = set(raw(sf, "dog_listings").id)
    assert all(r.id in ids for r in a)
    assert dogs.random_sample(spark, sf, n=10**9, seed=1).count() == len(raw(sf, "dog_listings"))


def test_record_view_round_trips_the_row(spark, data):
    sf = data
    df = raw(sf, "grocery_products")
    pid = int(df.product_id.iloc[3])
    rows = grocery.product_record_view(spark, sf, product_id=pid).orderBy("POSITION").collect()
    assert [r.ITEM for r in rows] == list(df.columns)
    row = df[df.product_id == pid].iloc[0]
    for r in rows:
        want = row[r.ITEM]
        if pd.isna(want):
            assert r.VALUE is None
        elif isinstance(want, float):
            assert float(r.VALUE) == want
        else:
            assert r.VALUE == str(want)
    assert grocery.product_record_view(spark, sf, product_id=-5).count() == 0


def _kept(sf):
    df = raw(sf, "survey_responses")
    edu = df.q12_education
    return df[df.q02_gender.notna() & edu.notna() & (edu != "Other")]


def _opts(df, prefix):
    cols = [c for c in df.columns if c.startswith(prefix)]
    return df[cols].apply(lambda r: [v for v in r if v is not None and not (isinstance(v, float) and np.isnan(v))], axis=1)


def test_survey_long_rows_follow_the_product_law(spark, sf):
    long = survey.survey_clean_long(spark, sf).toPandas()
    kept = _kept(sf)
    counts = {p: _opts(kept, p).map(len) for p in ["q44_", "q62_", "q63_"]}
    expected = (counts["q44_"].clip(lower=1) * counts["q62_"].clip(lower=1) * counts["q63_"].clip(lower=1))
    got = long.groupby("RESP_ID").size()
    assert dict(zip(kept.resp_id, expected)) == got.to_dict()
    one = long.drop_duplicates("RESP_ID").set_index("RESP_ID")
    k = counts["q62_"].set_axis(kept.resp_id)
    assert np.allclose(one.loc[k.index, "AI_ASST_WT"], np.where(k > 0, 1 / k.clip(lower=1), 0.0))
    assert set(long.EDUCATION.dropna()) <= {"Elementary", "High School", "Some College", "Bachelors", "Masters", "Professional", "Doctorate", "None"}


def _pareto_brute(sf, prefix, country=None):
    kept = _kept(sf)
    if country is not None:
        kept = kept[kept.q01_country == country]
    scores = {}
    for opts in _opts(kept, prefix):
        for o in opts:
            scores[o] = scores.get(o, 0.0) + 1.0 / len(opts)
    total = sum(scores.values())
    order = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    return [(i + 1, o, s, 100 * s / total) for i, (o, s) in enumerate(order)]


@pytest.mark.parametrize("prefix", ["q44_", "q62_", "q63_"])
def test_option_pareto_matches_brute_force(spark, sf, prefix):
    got = survey.option_pareto(spark, sf, question=prefix).orderBy("RANK").collect()
    want = _pareto_brute(sf, prefix)
    assert [(r.RANK, r.OPTION) for r in got] == [(w[0], w[1]) for w in want]
    assert all(r.SCORE == pytest.approx(w[2]) and r.PCT == pytest.approx(w[3]) for r, w in zip(got, want))
    assert got[-1].CUM_PCT == pytest.approx(sum(w[3] for w in want))


def test_gender_barbell_matches_brute_force(spark, sf):
    kept = _kept(sf)
    opts = _opts(kept, "q62_")
    share = {}
    for g in ["Man", "Woman"]:
        tot, per = 0.0, {}
        for o_list in opts[kept.q02_gender == g]:
            for o in o_list:
                per[o] = per.get(o, 0.0) + 1.0 / len(o_list)
                tot += 1.0 / len(o_list)
        share[g] = {o: 100 * v / tot for o, v in per.items()}
    for r in survey.gender_barbell(spark, sf, question="q62_").collect():
        assert r.MAN_PCT == pytest.approx(share["Man"].get(r.OPTION, 0.0))
        assert r.WOMAN_PCT == pytest.approx(share["Woman"].get(r.OPTION, 0.0))


def test_multi_choice_stats_match_brute_force(spark, sf):
    df = raw(sf, "survey_responses")
    cols = [c for c in df.columns if c.startswith("q62_")]
    base = df[df[cols].notna().any(axis=1)]
    got = {r.OPTION: r for r in survey.multi_choice_stats(spark, sf, prefix="q62_", precision=3).collect()}
    for c in cols:
        r = got[c[4:]]
        assert r.COUNT == df[c].notna().sum()
        assert r.WEIGHTED == pytest.approx(df.loc[df[c].notna(), "weight"].sum())
        assert r.PCT == pytest.approx(round(100 * r.COUNT / len(base), 3))
        assert r.WEIGHTED_PCT == pytest.approx(round(100 * r.WEIGHTED / base.weight.sum(), 3), abs=1e-3)


def test_question_stats_picks_the_treatment_from_the_columns(spark, sf):
    kinds = {p: {r.QTYPE for r in survey.question_stats(spark, sf, prefix=p).collect()} for p in ["q03_", "q62_", "q70_"]}
    assert kinds == {"q03_": {"single"}, "q62_": {"multi"}, "q70_": {"matrix"}}
    with pytest.raises(ValueError):
        survey.question_stats(spark, sf, prefix="q99_")


def test_mask_argument_errors(spark, sf):
    df = survey.responses(spark, sf)
    for bad in [survey.answer("q99", value="x"), survey.answer("q62"), survey.answer("q03"), survey.answer("q70", item="accuracy"),
                survey.answer("q62", option="nope")]:
        with pytest.raises(ValueError):
            survey.mask_column(df, bad)

"""Write-once tables, domain failures and stream restarts on small tables built here."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_frames_match, duck
from weekwise.plans import lockers, ports
from weekwise.sources import cache
from weekwise.streaming import common
from weekwise.streaming import dogs as dog_stream
from weekwise.streaming import lockers as locker_stream


def test_clean_table_is_written_once_then_reused(spark, sf, scratch):
    first = lockers.stored_clean_table(spark, sf)
    rows = first.count()
    # the first call in this session may already have found a stored copy
    again = lockers.stored_clean_table(spark, sf)
    assert cache.REPORTS["locker_clean"].reused
    assert again.count() == rows == len(pd.read_parquet(f"{sf}/locker_rentals.parquet"))


def test_materialize_reports_rows_and_leaves_no_staging(spark, sf, scratch):
    from pyspark.sql import functions as F

    root = os.path.join(scratch, "tables")
    seen = cache.count_rows("t")
    df = spark.read.parquet(f"{sf}/store_orders.parquet").observe(seen, F.count(F.lit(1)).alias("rows"))
    out = cache.materialize(spark, "orders_copy", df.where("quantity > 3"), inputs=[f"{sf}/store_orders.parquet"], root=root, read_observation=seen)
    rep = cache.REPORTS["orders_copy"]
    assert not rep.reused and rep.rows_read == len(pd.read_parquet(f"{sf}/store_orders.parquet"))
    assert rep.rows_written == out.count()
    cache.materialize(spark, "orders_copy", df, inputs=[f"{sf}/store_orders.parquet"], root=root)
    again = cache.REPORTS["orders_copy"]
    assert again.reused and (again.rows_read, again.rows_written) == (rep.rows_read, rep.rows_written)
    assert not [d for d in os.listdir(os.path.join(root, "orders_copy")) if "staging" in d]


def test_port_cleaning_fails_on_unknown_border(spark, sf, scratch):
    # made-up border value for the test
    df = pd.read_parquet(f"{sf}/port_crossings.parquet").head(200).copy()
    df.loc[df.index[5], "border"] = "US-Atlantis Border"
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    df.to_parquet(os.path.join(data, "port_crossings.parquet"), index=False)
    with pytest.raises(Exception):
        ports.port_clean_cache(spark, data).count()
    stored = os.path.join(scratch, "tables")
    assert not os.path.exists(stored) or not any("staging" not in d for d in os.listdir(stored))


def test_stream_restart_neither_loses_nor_repeats_rows(spark, sf, scratch):
    table = pd.read_parquet(f"{sf}/locker_rentals.parquet")
    half = len(table) // 2
    data = os.path.join(scratch, "incoming")
    os.makedirs(data)
    table.iloc[:half].to_parquet(os.path.join(data, "locker_rentals.parquet"), index=False)
    root = os.path.join(scratch, "streams")
    first = locker_stream.daily_counts(spark, data, root=root).toPandas()
    assert first.RENTALS.sum() == duck(data, lockers.STREAM_DAILY_COUNTS_SQL).RENTALS.sum()
    locker_stream.dedupe(spark, data, root=root).count()
    # the second half arrives as a new file; the restarted jobs only read that file
    table.iloc[half:].to_parquet(os.path.join(data, "locker_rentals-0002.parquet"), index=False)
    whole = os.path.join(scratch, "whole")
    os.makedirs(whole)
    table.to_parquet(os.path.join(whole, "locker_rentals.parquet"), index=False)
    assert_frames_match(locker_stream.daily_counts(spark, data, root=root), duck(whole, lockers.STREAM_DAILY_COUNTS_SQL))
    deduped = locker_stream.dedupe(spark, data, root=root)
    assert deduped.count() == table.reservation_id.nunique()
    assert deduped.select("reservation_id").distinct().count() == deduped.count()


def test_port_stream_restart_appends_only_new_rows(spark, sf, scratch):
    from weekwise.plans import ports as port_plans
    from weekwise.streaming import ports as port_stream

    table = pd.read_parquet(f"{sf}/port_crossings.parquet")
    cut = len(table) // 3
    data = os.path.join(scratch, "incoming")
    os.makedirs(data)
    table.iloc[:cut].to_parquet(os.path.join(data, "port_crossings.parquet"), index=False)
    root = os.path.join(scratch, "streams")
    first = port_stream.clean_to_parquet(spark, data, root=root).count()
    assert first == len(duck(data, port_plans.PORT_STREAM_ROWS_SQL))
    table.iloc[cut:].to_parquet(os.path.join(data, "port_crossings-0002.parquet"), index=False)
    port_stream.clean_to_parquet(spark, data, root=root)
    # a rerun with nothing new changes nothing
    out = port_stream.clean_to_parquet(spark, data, root=root)
    whole = os.path.join(scratch, "whole")
    os.makedirs(whole)
    table.to_parquet(os.path.join(whole, "port_crossings.parquet"), index=False)
    assert_frames_match(out, duck(whole, port_plans.PORT_STREAM_ROWS_SQL))


def test_streams_read_tables_stored_as_folders(spark, sf, scratch):
    table = pd.read_parquet(f"{sf}/locker_rentals.parquet")
    data, root = os.path.join(scratch, "incoming"), os.path.join(scratch, "streams")
    folder = os.path.join(data, "locker_rentals.parquet")
    os.makedirs(folder)
    table.iloc[:500].to_parquet(os.path.join(folder, "part-0.parquet"), index=False)
    table.iloc[500:].to_parquet(os.path.join(data, "locker_rentals_old.parquet"), index=False)
    assert locker_stream.running_by_locker(spark, data, root=root).toPandas().RENTALS.sum() == 500
    table.iloc[500:900].to_parquet(os.path.join(folder, "part-1.parquet"), index=False)
    assert locker_stream.running_by_locker(spark, data, root=root).toPandas().RENTALS.sum() == 900


def test_late_bike_counts_are_added(spark, scratch):
    from weekwise.streaming import bikes

    # made-up counts; the last file to arrive is the oldest
    data, root = os.path.join(scratch, "bikes"), os.path.join(scratch, "streams")
    os.makedirs(data)
    names = ["bike_counts.parquet", "bike_counts-2.parquet", "bike_counts-3.parquet"]
    for name, day in zip(names, ["06/01/2024", "09/01/2024", "01/01/2024"], strict=True):
        pd.DataFrame({"id_compteur": [1], "date": [day], "heure": ["10:15"], "nb_passages": [5]}).to_parquet(os.path.join(data, name), index=False)
        found = bikes.hourly_totals(spark, data, root=root).toPandas()
    assert len(found) == 3 and found.PASSAGES.sum() == 15


def test_a_slower_run_leaves_the_stored_table_whole(spark, scratch):
    source = os.path.join(scratch, "source.parquet")
    pd.DataFrame({"code": ["", "007", None]}).to_parquet(source, index=False)
    build = lambda: spark.read.parquet(source)

    def slow():
        cache.materialize(spark, "codes", build, inputs=[source], root=scratch)
        return build()

    out = cache.materialize(spark, "codes", slow, inputs=[source], root=scratch)
    assert {r.code for r in out.collect()} == {"", "007", None}
    assert cache.materialize(spark, "codes", build, inputs=[source], root=scratch).count() == 3


def test_empty_and_partitioned_tables_keep_their_columns(spark, scratch):
    source = os.path.join(scratch, "source.parquet")
    pd.DataFrame({"code": ["007"], "n": [1]}).to_parquet(source, index=False)
    for name, kept in [("none", "n > 5"), ("one", "n = 1")]:
        build = lambda kept=kept: spark.read.parquet(source).where(kept)
        for _ in range(2):
            out = cache.materialize(spark, name, build, inputs=[source], root=scratch, partition_by=["code"])
            assert out.dtypes == [("code", "string"), ("n", "bigint")]
            assert [tuple(r) for r in out.collect()] == ([("007", 1)] if name == "one" else [])


def test_a_run_stopped_while_publishing_leaves_the_table_to_be_built(spark, scratch, monkeypatch):
    source = os.path.join(scratch, "source.parquet")
    pd.DataFrame({"n": [1, 2]}).to_parquet(source, index=False)
    build = lambda: spark.read.parquet(source)

    def stopped(spark, path, text):
        write(spark, path, "" if path.endswith(".pointer") else text)
        if path.endswith(".pointer"):
            raise KeyboardInterrupt

    write = cache._write_text
    monkeypatch.setattr(cache, "_write_text", stopped)
    with pytest.raises(KeyboardInterrupt):
        cache.materialize(spark, "numbers", build, inputs=[source], root=scratch)
    monkeypatch.undo()
    assert cache.materialize(spark, "numbers", build, inputs=[source], root=scratch).count() == 2


def test_merged_tables_read_one_snapshot_and_its_tail(spark, scratch):
    table = common.MergedTable(os.path.join(scratch, "totals"), ["k"], {"n": F.sum, "last": F.max}, snapshot_every=3)
    schema = "k string, n bigint, last int"
    assert table.read(spark, schema).count() == 0
    for batch in range(8):
        rows = spark.createDataFrame([("a", 1, batch), ("a", 1, -batch), (f"only {batch}", 5, None)], schema)
        table.add(rows, batch)
        table.add(rows, batch)  # a replay adds nothing
    assert [os.path.basename(p) for p in table.parts(spark)] == ["snapshot=5", "batch=6", "batch=7"]
    got = {r.k: (r.n, r["last"]) for r in common.MergedTable(table.path, ["k"], table.merged).read(spark, schema).collect()}
    assert got == {"a": (16, 7)} | {f"only {b}": (5, None) for b in range(8)}


@pytest.mark.parametrize("cuts", [[0.5], [0.1, 0.2, 0.9]])
def test_dog_streams_do_not_depend_on_batches_order_or_restarts(spark, odd_dir, scratch, cuts):
    table = pd.read_parquet(f"{odd_dir}/dog_status_changes.parquet").sample(frac=1, random_state=len(cuts))
    data, root = os.path.join(scratch, "incoming"), os.path.join(scratch, "streams")
    os.makedirs(data)
    edges = [0, *[int(len(table) * c) for c in cuts], len(table)]
    for part, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
        name = f"dog_status_changes-{part}.parquet" if part else "dog_status_changes.parquet"
        table.iloc[a:b].to_parquet(os.path.join(data, name), index=False)
        status = dog_stream.current_status(spark, data, root=root)
        outcomes = dog_stream.monthly_outcomes(spark, data, root=root)
    assert_frames_match(status, duck(odd_dir, dog_stream.CURRENT_STATUS_SQL))
    assert_frames_match(outcomes, duck(odd_dir, dog_stream.MONTHLY_OUTCOMES_SQL))

"""Readers and writers on small files written here (including a byte-order mark and bad cells, made up for the tests)."""

import os

from weekwise.sources import tables


def test_tolerant_csv_with_schema_bom_and_tabs(spark, scratch):
    path = os.path.join(scratch, "in.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("﻿name\tamount\tday\n")
        f.write("a\t1.5\t2024-01-02\n")
        f.write("b\tnot a number\t2024-13-40\n")
    df = tables.read_csv(spark, path, schema="name string, amount double, day date", sep="\t", date_format="yyyy-MM-dd")
    rows = [tuple(r) for r in df.orderBy("name").collect()]
    assert rows[0][:2] == ("a", 1.5) and str(rows[0][2]) == "2024-01-02"
    assert rows[1] == ("b", None, None)
    plain = tables.read_csv(spark, path, sep="\t")
    assert plain.columns == ["name", "amount", "day"]
    assert {f.dataType.simpleString() for f in plain.schema.fields} == {"string"}


def test_parquet_and_csv_round_trip(spark, scratch, sf):
    df = tables.read_table(spark, sf, "country_codes")
    pq = os.path.join(scratch, "codes_pq")
    tables.write_parquet(df, pq, partition_by=["is_aggregate"])
    # partition values come back as text unless they look numeric or like dates
    stored = spark.read.parquet(pq)
    back = stored.withColumn("is_aggregate", stored["is_aggregate"].cast("boolean")).select(*df.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    out = os.path.join(scratch, "codes_csv")
    tables.write_csv(df.select("country_code", "country_name"), out)
    again = tables.read_csv(spark, out, schema="country_code string, country_name string")
    assert again.count() == df.count()


def test_csv_after_preamble_lines(spark, scratch):
    folder = os.path.join(scratch, "with_preamble")
    os.makedirs(folder)
    # made-up export with a two-line preamble in each file
    for part, rows in [("a", [("x", "1"), ("y", "oops")]), ("b", [("z", "3")])]:
        with open(os.path.join(folder, f"{part}.csv"), "w") as f:
            f.write("Exported by the water board\nUnits: cubic metres\nsite,flow\n")
            for r in rows:
                f.write(",".join(r) + "\n")
    df = tables.read_csv_after_preamble(spark, folder, "site string, flow double", skip_lines=2)
    assert sorted(tuple(r) for r in df.collect()) == [("x", 1.0), ("y", None), ("z", 3.0)]


def test_preamble_is_dropped_once_per_file_whatever_the_cells_hold(spark, scratch):
    # made-up exports with quoted line breaks, separators, blanks, a short row and unreadable cells
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    rows = {"a": ['1,"two\nlines, and ""quotes"""', "x,plain"], "b": ['2,"  blanks  "', "3"], "c": []}
    for name, lines in rows.items():
        with open(os.path.join(folder, f"{name}.csv"), "w") as f:
            f.write("\n".join([f"Report {name}, all sites", "site,note", *lines]) + "\n")
    got = tables.read_csv_after_preamble(spark, folder, "site int, note string", skip_lines=1)
    want = {(1, 'two\nlines, and "quotes"'), (None, "plain"), (2, "  blanks  "), (3, None)}
    assert {tuple(r) for r in got.collect()} == want and got.count() == 4


def test_preamble_of_files_that_are_split(spark, scratch):
    path = os.path.join(scratch, "long.csv")
    with open(path, "w") as f:
        f.write("made-up report\nn\n" + "".join(f"{i}\n" for i in range(50_000)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000b")
    try:
        got = tables.read_csv_after_preamble(spark, path, "n bigint", skip_lines=1, multi_line=False)
        assert got.rdd.getNumPartitions() > 5 and sorted(r.n for r in got.collect()) == list(range(50_000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)

"""The command-line runner resolves a query by name and writes its result."""

import os

import pandas as pd

from weekwise.__main__ import main, resolve
from weekwise.plans import sales
from weekwise.streaming import ports as port_stream


def test_resolve_names():
    assert resolve("sales.country_totals") is sales.country_totals
    assert resolve("streaming.ports.clean_to_parquet") is port_stream.clean_to_parquet


def test_run_writes_the_result(spark, sf, scratch):
    out = os.path.join(scratch, "totals")
    main(["sales.country_totals", sf, "--out", out])
    written = pd.read_parquet(out)
    assert list(written.columns) == ["COUNTRY", "ISO_3", "SALES", "ORDERS", "LINES"]
    assert written.LINES.sum() == sales.dated_lines(spark, sf).count()

"""Column helpers on small rows built here, including awkward values (all made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from weekwise.functions import dates, numbers, text


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_title_case_splits_on_non_letters(spark):
    df = one_col(spark, ["drink-soft-energy", "JOHN o'BRIEN", "  ana  maria ", None, ""])
    got = [r[0] for r in df.select(text.title_case("v")).collect()]
    assert got == ["Drink-Soft-Energy", "John O'Brien", "  Ana  Maria ", None, ""]


def test_title_case_with_whitespace_words_only(spark):
    df = one_col(spark, ["mAX\tbuddy", "o'neil"])
    got = [r[0] for r in df.select(text.title_case("v", separators=r"\s")).collect()]
    assert got == ["Max\tBuddy", "O'neil"]


def test_replace_first_and_remove_first_literal(spark):
    df = one_col(spark, ["a.b.c", "US-Canada Border Border", None])
    got = df.select(text.replace_first("v", r"\.", "-").alias("r"), text.remove_first_literal("v", " Border").alias("s")).collect()
    assert [tuple(r) for r in got] == [("a-b.c", "a.b.c"), ("US-Canada Border Border", "US-Canada Border"), (None, None)]


def test_parse_number_from_decorated_text(spark):
    df = one_col(spark, ["1,044.63", "", None, "£4.99", "85%", "<5.2", "n/a"])
    got = [r[0] for r in df.select(text.parse_number("v")).collect()]
    assert got == [1044.63, None, None, 4.99, 85.0, 5.2, None]


def test_point_coordinates_longitude_first(spark):
    df = one_col(spark, ["POINT (-86.422402 42.524005)", None, "garbage"])
    lon, lat = text.point_coordinates("v")
    got = [tuple(r) for r in df.select(lon, lat).collect()]
    assert got == [(-86.422402, 42.524005), (None, None), (None, None)]


def test_last_token_and_before_first(spark):
    df = one_col(spark, ["12 Main St, Town, NY 10001", "no comma here", None])
    got = [tuple(r) for r in df.select(text.before_first("v", ","), text.last_token("v")).collect()]
    assert got == [("12 Main St", "10001"), ("no comma here", "here"), (None, None)]


def test_two_digit_years_pivot_at_69(spark):
    df = one_col(spark, ["Jan-96", "Dec-24", "Jul-69", "Feb-68", "bad", None, "may-05"])
    got = [r[0] for r in df.select(dates.parse_month_year("v")).collect()]
    assert got == [dt.date(1996, 1, 1), dt.date(2024, 12, 1), dt.date(1969, 7, 1), dt.date(2068, 2, 1), None, None, dt.date(2005, 5, 1)]


def test_wallclock_parse_is_time_zone_free_and_tolerant(spark):
    df = one_col(spark, ["06/08/2022 15:33", "13/45/2022 10:00", None, "06/08/2022"])
    got = [r[0] for r in df.select(dates.parse_wallclock("v", "MM/dd/yyyy HH:mm")).collect()]
    assert got == [dt.datetime(2022, 6, 8, 15, 33), None, None, None]


def test_week_starts_monday_and_weekday_numbers(spark):
    df = one_col(spark, ["2024-01-07", "2024-01-08"], "string").select(F.to_date("v").alias("d"))
    got = [tuple(r) for r in df.select(dates.period_start("d", "week"), dates.iso_weekday("d")).collect()]
    assert got == [(dt.date(2024, 1, 1), 7), (dt.date(2024, 1, 8), 1)]


def test_decade_label(spark):
    df = one_col(spark, [1999, 2000, 1960], "bigint")
    assert [r[0] for r in df.select(dates.decade_label("v")).collect()] == ["1990s", "2000s", "1960s"]


def test_null_skipping_row_sums_and_shares(spark):
    df = spark.createDataFrame([(1, None), (None, None), (2, 3)], "a int, b int")
    got = [tuple(r) for r in df.select(numbers.sum_horizontal("a", "b"), numbers.mean_horizontal("a", "b")).collect()]
    assert got == [(1, 1.0), (0, None), (5, 2.5)]
    arr = spark.createDataFrame([(["x", "y"],), ([],)], "a array<string>")
    assert [r[0] for r in arr.select(numbers.share_weight("a")).collect()] == [0.5, 0.0]


def test_truncate_toward_zero(spark):
    df = one_col(spark, [1.9, -1.9, 0.0], "double")
    assert [r[0] for r in df.select(numbers.truncate_to_long("v")).collect()] == [1, -1, 0]


def test_wallclock_is_kept_in_a_daylight_saving_gap(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_col(spark, ["03/10/2024 02:30"])
        got = df.select(dates.parse_wallclock("v", "MM/dd/yyyy HH:mm")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.datetime(2024, 3, 10, 2, 30)


def test_numbers_are_plain_decimals_only(spark):
    from weekwise.functions.text import parse_number

    rows = spark.createDataFrame([("1,234.5",), ("12d",), ("NaN",), ("<5.2",), ("",), ("7\nx",)], "t string")
    assert [r[0] for r in rows.select(parse_number("t")).collect()] == [1234.5, None, None, 5.2, None, None]


def test_masks_name_what_their_question_needs(spark):
    import pytest

    from weekwise.plans.survey import answer, mask_column

    raw = spark.createDataFrame([("x", "good", "bad"), ("y", "bad", "good")], "q02_gender string, q70_speed string, q70_cost string")
    for wrong in (answer("q70", option="speed"), answer("q70", item="speed"), answer("q02", option="gender"), answer("q02")):
        with pytest.raises(ValueError):
            mask_column(raw, wrong)
    assert raw.where(mask_column(raw, answer("q70", item="speed", value="good"))).count() == 1

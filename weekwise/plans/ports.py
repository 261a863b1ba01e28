"""Border-port crossings: cleaning to entries per port and month, and views.

:func:`port_clean_cache` drops unusable rows, parses the two-digit-year month
labels and the WKT position, sums values per (border, state, port, month,
position) and stores the result once as Parquet.  The grouped table is small
compared with the raw one (one row per port, month and position instead of
per measure), and every view below reads it.  The border label is checked
against its two-value domain; rows outside it stop the job instead of being
stored silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.functions.dates import decade_label, parse_month_year
from weekwise.functions.text import point_coordinates, remove_first_literal, snake_name
from weekwise.operators.frames import attach_totals, first_difference, percent_change
from weekwise.operators.quantiles import approx_quantiles
from weekwise.operators.ranking import rank_all, sort_cols, top_and_bottom, top_n_per_group
from weekwise.operators.reshape import pivot, transpose
from weekwise.sources.cache import count_rows, materialize
from weekwise.sources.tables import read_table, spread_small_input, table_path

# The two borders a cleaned row may belong to.
BORDERS = ["US-Canada", "US-Mexico"]
# Measures of the crossing export, in their usual listing order.
MEASURES = [
    "Personal Vehicles", "Personal Vehicle Passengers", "Pedestrians", "Trucks",
    "Truck Containers Loaded", "Truck Containers Empty", "Buses", "Bus Passengers",
    "Trains", "Train Passengers", "Rail Containers Loaded", "Rail Containers Empty",
]
# Measures that make work at the border, lightest first.
WEIGHTED_MEASURES = ["Pedestrians", "Personal Vehicles", "Buses", "Trucks", "Trains"]

GROUP_KEYS = ["BORDER", "STATE", "PORT", "DATE", "LAT", "LON"]


def usable_rows(raw: DataFrame) -> DataFrame:
    """Rows with a state and a positive value."""
    return raw.where(F.col("state").isNotNull() & F.col("value").isNotNull() & (F.col("value") > 0))


def clean_row_values(rows: DataFrame) -> DataFrame:
    """Per-row cleaned columns (no grouping): port, border, month, position, entries."""
    lon, lat = point_coordinates("point")
    return rows.select(
        F.col("port_code").alias("PORT_CODE"),
        F.col("port_name").alias("PORT"),
        F.col("state").alias("STATE"),
        remove_first_literal("border", " Border").alias("BORDER"),
        F.col("measure").alias("MEASURE"),
        parse_month_year("date").alias("DATE"),
        lon.alias("LON"),
        lat.alias("LAT"),
        (F.col("value") * F.lit(1e-6)).alias("ENTRY_NUM"),
    )


def group_entries(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GROUP_KEYS).agg(F.sum("ENTRY_NUM").alias("ENTRY_NUM"))


def require_borders(table: DataFrame) -> DataFrame:
    """Make the job fail on a BORDER outside the domain.

    The check is an expression evaluated while the rows are produced (no
    extra pass); a failing write is never moved into place.
    """
    ok = F.col("BORDER").isin(BORDERS)
    message = F.concat(F.lit(f"BORDER outside {BORDERS}: "), F.coalesce(F.col("BORDER"), F.lit("null")))
    return table.withColumn("BORDER", F.when(ok, F.col("BORDER")).otherwise(F.raise_error(message)))


def port_clean_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries (millions) per border, state, port, month and position; stored once.

    The border domain is checked on the grouped rows while they are written,
    so a bad border fails the job and never reaches the stored table.
    """
    seen = count_rows("port_crossings")

    def build() -> DataFrame:
        raw = spread_small_input(read_table(spark, data_dir, "port_crossings")).observe(seen, F.count(F.lit(1)).alias("rows"))
        return require_borders(group_entries(clean_row_values(usable_rows(raw))))

    path = table_path(data_dir, "port_crossings")
    stored = materialize(spark, "port_clean", build, inputs=[path], read_observation=seen)
    return stored.select(*GROUP_KEYS, "ENTRY_NUM")


def entries_by_border_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly entries per border."""
    return port_clean_cache(spark, data_dir).groupBy("BORDER", "DATE").agg(F.sum("ENTRY_NUM").alias("ENTRY_NUM"))


def port_totals(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    rows = port_clean_cache(spark, data_dir)
    if start is not None:
        rows = rows.where(F.col("DATE") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("DATE") <= F.lit(end).cast("date"))
    return rows.groupBy("PORT", "STATE").agg(F.sum("ENTRY_NUM").alias("TOTAL"))


def top_bottom_ports(spark: SparkSession, data_dir: str, start=None, end=None, n: int = 10) -> DataFrame:
    """Ten busiest and ten quietest ports by total entries in a month range.

    Both ends come from take-ordered plans (k rows per partition), and the
    bottom rows carry their position in the whole order.
    """
    totals = port_totals(spark, data_dir, start, end)
    order = [("TOTAL", False), ("PORT", True), ("STATE", True)]
    out = top_and_bottom(totals, order, n, rank_from_each_end=False)
    return out.select("END", F.col("RANK").cast("bigint"), "PORT", "STATE", "TOTAL")


def top10_series(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Monthly entries of the busiest ports (positions merged)."""
    rows = port_clean_cache(spark, data_dir)
    totals = rows.groupBy("PORT", "STATE").agg(F.sum("ENTRY_NUM").alias("TOTAL"))
    top = totals.orderBy(*sort_cols([("TOTAL", False), ("PORT", True), ("STATE", True)])).limit(n).select("PORT", "STATE")
    chosen = rows.join(F.broadcast(top), ["PORT", "STATE"], "left_semi")
    return chosen.groupBy("PORT", "STATE", "DATE").agg(F.sum("ENTRY_NUM").alias("ENTRY_NUM"))


def map_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box and centre of the distinct port positions per border."""
    pts = port_clean_cache(spark, data_dir).where(F.col("LAT").isNotNull() & F.col("LON").isNotNull())
    box = pts.groupBy("BORDER").agg(
        F.min("LAT").alias("MIN_LAT"), F.max("LAT").alias("MAX_LAT"), F.min("LON").alias("MIN_LON"), F.max("LON").alias("MAX_LON")
    )
    return box.withColumns(
        {"CENTER_LAT": (F.col("MIN_LAT") + F.col("MAX_LAT")) / 2, "CENTER_LON": (F.col("MIN_LON") + F.col("MAX_LON")) / 2}
    )


def measure_year_pivot(spark: SparkSession, data_dir: str, measures: list[str] = MEASURES) -> DataFrame:
    """Crossings per year, one column per measure (snake-case names)."""
    raw = read_table(spark, data_dir, "port_crossings").where(F.col("value").isNotNull())
    rows = raw.select(F.year(parse_month_year("date")).cast("int").alias("YEAR"), "measure", "value")
    table = pivot(rows, ["YEAR"], "measure", list(measures), F.sum("value"), names=snake_name)
    return table.select("YEAR", *[snake_name(m) for m in measures])


def yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly entries per border with first difference and percent change."""
    yearly = port_clean_cache(spark, data_dir).groupBy("BORDER", F.year("DATE").cast("int").alias("YEAR")).agg(
        F.sum("ENTRY_NUM").alias("TOTAL")
    )
    out = percent_change(first_difference(yearly, ["BORDER"], "YEAR", "TOTAL"), ["BORDER"], "YEAR", "TOTAL")
    return out.select("BORDER", "YEAR", "TOTAL", "DIFF", "PCT_CHANGE")


def state_summary(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Per state: total and mean entries, distinct ports, rank and top-15 flag."""
    per_state = port_clean_cache(spark, data_dir).groupBy("STATE").agg(
        F.sum("ENTRY_NUM").alias("TOTAL"), F.avg("ENTRY_NUM").alias("MEAN"), F.count_distinct("PORT").alias("PORTS")
    )
    ranked = rank_all(per_state, [("TOTAL", False), ("STATE", True)])
    return ranked.select("STATE", "TOTAL", "MEAN", "PORTS", F.col("RANK").cast("bigint"), (F.col("RANK") <= top).alias("TOP15"))


def code_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per port code: distinct names, states, borders and positions, and whether each is single."""
    raw = read_table(spark, data_dir, "port_crossings")
    position = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.struct("latitude", "longitude"))
    # a code has few different descriptions, so the distinct counts work on those and not on all rows
    described = raw.groupBy("port_code", "port_name", "state", "border", "latitude", "longitude").agg(F.count(F.lit(1)).alias("_rows"))
    out = described.groupBy(F.col("port_code").alias("PORT_CODE")).agg(
        F.sum("_rows").alias("ROWS"),
        F.count_distinct("port_name").alias("NAMES"),
        F.count_distinct("state").alias("STATES"),
        F.count_distinct("border").alias("BORDERS"),
        F.count_distinct(position).alias("POSITIONS"),
    )
    consistent = (F.col("NAMES") <= 1) & (F.col("STATES") <= 1) & (F.col("BORDERS") <= 1) & (F.col("POSITIONS") <= 1)
    return out.withColumn("CONSISTENT", consistent)


def clean_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and value sums after each cleaning stage, from one pass over the raw table."""
    raw = read_table(spark, data_dir, "port_crossings")
    state_ok = F.col("state").isNotNull()
    value_ok = state_ok & F.col("value").isNotNull() & (F.col("value") > 0)
    stages = raw.agg(
        F.count(F.lit(1)).alias("r1"),
        F.sum("value").cast("double").alias("v1"),
        F.count_if(state_ok).alias("r2"),
        F.sum(F.when(state_ok, F.col("value"))).cast("double").alias("v2"),
        F.count_if(value_ok).alias("r3"),
        F.sum(F.when(value_ok, F.col("value"))).cast("double").alias("v3"),
    )
    grouped = port_clean_cache(spark, data_dir).agg(
        F.count(F.lit(1)).alias("r4"), (F.sum("ENTRY_NUM") * F.lit(1e6)).alias("v4")
    )
    names = ["read", "state_present", "value_positive", "grouped"]
    cells = F.inline(
        F.array(*[F.struct(F.lit(i + 1).alias("STAGE_NUM"), F.lit(n).alias("STAGE"), F.col(f"r{i + 1}").alias("ROWS"), F.col(f"v{i + 1}").alias("VALUE_SUM")) for i, n in enumerate(names)])
    )
    return attach_totals(stages, grouped).select(cells)


def measure_share_by_border(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure's share of its border's yearly crossings (kept rows as in the cleaning)."""
    rows = clean_row_values(usable_rows(read_table(spark, data_dir, "port_crossings")))
    per = rows.groupBy("BORDER", F.year("DATE").cast("int").alias("YEAR"), "MEASURE").agg(F.sum("ENTRY_NUM").alias("ENTRY_NUM"))
    total = F.sum("ENTRY_NUM").over(Window.partitionBy("BORDER", "YEAR"))
    return per.withColumn("SHARE", F.col("ENTRY_NUM") * 100.0 / total)


def ports_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the sorted list of its cleaned ports and their number (state -> ports menu)."""
    rows = port_clean_cache(spark, data_dir).select("STATE", "PORT").distinct()
    out = rows.groupBy("STATE").agg(F.array_sort(F.collect_list("PORT")).alias("PORTS"))
    return out.withColumn("PORT_COUNT", F.size("PORTS"))


def value_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive values per measure."""
    raw = read_table(spark, data_dir, "port_crossings").where(F.col("value").isNotNull() & (F.col("value") > 0))
    out = approx_quantiles(raw, ["measure"], "value", {"P50": 0.5, "P90": 0.9, "P99": 0.99}, accuracy)
    return out.select(F.col("measure").alias("MEASURE"), *[F.col(c).cast("bigint").alias(c) for c in ("P50", "P90", "P99")])


def border_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each port's percentage of its border's entries in every month.

    The shares of a border and month must add up to 100; the job fails if they don't.
    """
    per_port = port_clean_cache(spark, data_dir).groupBy("BORDER", "DATE", "STATE", "PORT").agg(F.sum("ENTRY_NUM").alias("ENTRY_NUM"))
    month = Window.partitionBy("BORDER", "DATE")
    shares = per_port.withColumn("SHARE_PCT", F.col("ENTRY_NUM") * 100 / F.sum("ENTRY_NUM").over(month))
    whole = F.abs(F.sum("SHARE_PCT").over(month) - 100) < 1e-6
    message = F.concat_ws(" ", F.lit("shares do not add up to 100:"), "BORDER", F.col("DATE").cast("string"))
    return shares.withColumn("_whole", whole).select(
        "BORDER", "DATE", "STATE", "PORT", "ENTRY_NUM", F.when(F.col("_whole"), F.col("SHARE_PCT")).otherwise(F.raise_error(message)).alias("SHARE_PCT")
    )


def map_points(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Position and total entries of every port (of one state, if given), with their base-10 logarithm for colours."""
    rows = port_clean_cache(spark, data_dir).where(F.col("LAT").isNotNull() & F.col("LON").isNotNull())
    if state is not None:
        rows = rows.where(F.col("STATE") == F.lit(state))
    totals = rows.groupBy("STATE", "PORT", "LAT", "LON").agg(F.sum("ENTRY_NUM").alias("ENTRY_NUM"))
    return totals.withColumn("LOG_ENTRIES", F.log10("ENTRY_NUM"))


def weighted_load_by_decade(spark: SparkSession, data_dir: str, weights: tuple[float, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Crossings per decade and kind, weighted by the work that each kind makes, beside the mean decade.

    ``weights`` belong to pedestrians, personal vehicles, buses, trucks and trains.
    Rows are summed per month label first, so only a few hundred labels are parsed.
    """
    raw = read_table(spark, data_dir, "port_crossings").where(F.col("value").isNotNull())
    per_label = raw.groupBy("date").agg(*[F.sum(F.when(F.col("measure") == m, F.col("value"))).alias(snake_name(m).upper()) for m in WEIGHTED_MEASURES])
    names = [snake_name(m).upper() for m in WEIGHTED_MEASURES]
    decades = per_label.groupBy(decade_label(F.year(parse_month_year("date"))).alias("DECADE")).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names]
    )
    load = sum(F.col(c) * F.lit(float(w)) for c, w in zip(names, weights, strict=True))
    # a handful of decades: one window over all of them
    return decades.withColumn("WEIGHTED_LOAD", load).withColumn("MEAN_LOAD", F.avg("WEIGHTED_LOAD").over(Window.partitionBy()))


def peak_gap_top10(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ports of each border that lie furthest below their busiest month, side by side.

    The gap compares a port's latest month with its busiest one.  The ports of
    a border become columns, and their name, state and figures rows.
    """
    # summed by the raw labels first, so that each port and month is parsed once
    raw = usable_rows(read_table(spark, data_dir, "port_crossings")).groupBy("border", "port_name", "state", "date").agg(F.sum("value").alias("ENTRIES"))
    port = ["BORDER", "PORT", "STATE"]
    named = raw.select(remove_first_literal("border", " Border").alias("BORDER"), F.col("port_name").alias("PORT"), "state", parse_month_year("date").alias("DATE"), "ENTRIES")
    monthly = require_borders(named).groupBy(*port, "DATE").agg(F.sum("ENTRIES").alias("ENTRIES"))
    latest = monthly.agg(F.max("DATE").alias("_latest"))
    ports = attach_totals(monthly, latest).groupBy(*port).agg(
        F.max(F.when(F.col("DATE") == F.col("_latest"), F.col("ENTRIES"))).alias("CURRENT"), F.max("ENTRIES").alias("PEAK")
    )
    gap = F.col("PEAK") / F.col("CURRENT")
    top = top_n_per_group(ports.where(F.col("CURRENT").isNotNull()), ["BORDER"], [gap.desc(), F.col("PORT"), F.col("STATE")], n)
    shown = top.select("BORDER", F.concat(F.lit("TOP_"), "RANK").alias("TOP"), "PORT", "STATE", "CURRENT", "PEAK")
    return transpose(shown, "TOP", by=["BORDER"], names=[f"TOP_{k}" for k in range(1, n + 1)])


# Reference SQL (DuckDB dialect).

_ROW_CLEAN = """
SELECT port_code AS PORT_CODE, port_name AS PORT, state AS STATE, regexp_replace(border, ' Border', '') AS BORDER,
       measure AS MEASURE,
       make_date(CASE WHEN CAST(right(date, 2) AS INT) >= 69 THEN 1900 ELSE 2000 END + CAST(right(date, 2) AS INT),
                 CAST(strftime(strptime(left(date, 3), '%b'), '%m') AS INT), 1) AS DATE,
       TRY_CAST(regexp_extract(point, 'POINT \\(([-0-9.]+) ([-0-9.]+)\\)', 1) AS DOUBLE) AS LON,
       TRY_CAST(regexp_extract(point, 'POINT \\(([-0-9.]+) ([-0-9.]+)\\)', 2) AS DOUBLE) AS LAT,
       value * 1e-6 AS ENTRY_NUM
FROM port_crossings WHERE state IS NOT NULL AND value IS NOT NULL AND value > 0
"""

PORT_STREAM_ROWS_SQL = _ROW_CLEAN

PORT_CLEAN_SQL = f"""
SELECT BORDER, STATE, PORT, DATE, LAT, LON, sum(ENTRY_NUM) AS ENTRY_NUM FROM ({_ROW_CLEAN}) GROUP BY ALL
"""

ENTRIES_BY_BORDER_MONTH_SQL = f"SELECT BORDER, DATE, sum(ENTRY_NUM) AS ENTRY_NUM FROM ({PORT_CLEAN_SQL}) GROUP BY 1, 2"

TOP_BOTTOM_PORTS_SQL = f"""
WITH t AS (SELECT PORT, STATE, sum(ENTRY_NUM) AS TOTAL FROM ({PORT_CLEAN_SQL}) GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (ORDER BY TOTAL DESC, PORT, STATE) AS RANK, count(*) OVER () AS n FROM t)
SELECT 'top' AS END, RANK, PORT, STATE, TOTAL FROM r WHERE RANK <= 10
UNION ALL
SELECT 'bottom', RANK, PORT, STATE, TOTAL FROM r WHERE RANK > n - 10
"""

TOP10_SERIES_SQL = f"""
WITH c AS ({PORT_CLEAN_SQL}),
     t AS (SELECT PORT, STATE FROM c GROUP BY 1, 2 ORDER BY sum(ENTRY_NUM) DESC, PORT, STATE LIMIT 10)
SELECT PORT, STATE, DATE, sum(ENTRY_NUM) AS ENTRY_NUM FROM c SEMI JOIN t USING (PORT, STATE) GROUP BY 1, 2, 3
"""

MAP_CENTRE_SQL = f"""
SELECT BORDER, min(LAT) AS MIN_LAT, max(LAT) AS MAX_LAT, min(LON) AS MIN_LON, max(LON) AS MAX_LON,
       (min(LAT) + max(LAT)) / 2 AS CENTER_LAT, (min(LON) + max(LON)) / 2 AS CENTER_LON
FROM ({PORT_CLEAN_SQL}) WHERE LAT IS NOT NULL AND LON IS NOT NULL GROUP BY 1
"""

YEARLY_CHANGE_SQL = f"""
WITH y AS (SELECT BORDER, year(DATE)::INT AS YEAR, sum(ENTRY_NUM) AS TOTAL FROM ({PORT_CLEAN_SQL}) GROUP BY 1, 2)
SELECT BORDER, YEAR, TOTAL, TOTAL - lag(TOTAL) OVER w AS DIFF,
       CASE WHEN lag(TOTAL) OVER w = 0 THEN NULL ELSE 100 * (TOTAL - lag(TOTAL) OVER w) / lag(TOTAL) OVER w END AS PCT_CHANGE
FROM y WINDOW w AS (PARTITION BY BORDER ORDER BY YEAR)
"""

STATE_SUMMARY_SQL = f"""
WITH s AS (SELECT STATE, sum(ENTRY_NUM) AS TOTAL, avg(ENTRY_NUM) AS MEAN, count(DISTINCT PORT) AS PORTS
           FROM ({PORT_CLEAN_SQL}) GROUP BY 1)
SELECT STATE, TOTAL, MEAN, PORTS, row_number() OVER (ORDER BY TOTAL DESC, STATE) AS RANK,
       row_number() OVER (ORDER BY TOTAL DESC, STATE) <= 15 AS TOP15 FROM s
"""

CODE_CONSISTENCY_SQL = """
SELECT port_code AS PORT_CODE, count(*) AS ROWS, count(DISTINCT port_name) AS NAMES, count(DISTINCT state) AS STATES,
       count(DISTINCT border) AS BORDERS,
       count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN (latitude, longitude) END) AS POSITIONS,
       count(DISTINCT port_name) <= 1 AND count(DISTINCT state) <= 1 AND count(DISTINCT border) <= 1
         AND count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN (latitude, longitude) END) <= 1 AS CONSISTENT
FROM port_crossings GROUP BY 1
"""

CLEAN_CONTROL_TOTALS_SQL = f"""
SELECT 1 AS STAGE_NUM, 'read' AS STAGE, count(*) AS ROWS, sum(value)::DOUBLE AS VALUE_SUM FROM port_crossings
UNION ALL SELECT 2, 'state_present', count(*), sum(value)::DOUBLE FROM port_crossings WHERE state IS NOT NULL
UNION ALL SELECT 3, 'value_positive', count(*), sum(value)::DOUBLE FROM port_crossings
          WHERE state IS NOT NULL AND value IS NOT NULL AND value > 0
UNION ALL SELECT 4, 'grouped', count(*), sum(ENTRY_NUM) * 1e6 FROM ({PORT_CLEAN_SQL})
"""

MEASURE_YEAR_PIVOT_SQL = (
    "SELECT CASE WHEN CAST(right(date, 2) AS INT) >= 69 THEN 1900 ELSE 2000 END + CAST(right(date, 2) AS INT) AS YEAR, "
    + ", ".join(f"sum(value) FILTER (WHERE measure = '{m}') AS {snake_name(m)}" for m in MEASURES)
    + " FROM port_crossings WHERE value IS NOT NULL GROUP BY 1"
)

PORTS_PER_STATE_SQL = f"""
SELECT STATE, list_sort(list(DISTINCT PORT)) AS PORTS, count(DISTINCT PORT) AS PORT_COUNT FROM ({PORT_CLEAN_SQL}) GROUP BY 1
"""

MEASURE_SHARE_BY_BORDER_SQL = f"""
WITH m AS (SELECT BORDER, year(DATE)::INT AS YEAR, MEASURE, sum(ENTRY_NUM) AS ENTRY_NUM FROM ({_ROW_CLEAN}) GROUP BY 1, 2, 3)
SELECT *, 100.0 * ENTRY_NUM / sum(ENTRY_NUM) OVER (PARTITION BY BORDER, YEAR) AS SHARE FROM m
"""

BORDER_MONTHLY_SHARE_SQL = f"""
WITH p AS (SELECT BORDER, DATE, STATE, PORT, sum(ENTRY_NUM) AS ENTRY_NUM FROM ({PORT_CLEAN_SQL}) GROUP BY ALL)
SELECT *, 100 * ENTRY_NUM / sum(ENTRY_NUM) OVER (PARTITION BY BORDER, DATE) AS SHARE_PCT FROM p
"""

MAP_POINTS_SQL = f"""
SELECT STATE, PORT, LAT, LON, sum(ENTRY_NUM) AS ENTRY_NUM, log10(sum(ENTRY_NUM)) AS LOG_ENTRIES
FROM ({PORT_CLEAN_SQL}) WHERE LAT IS NOT NULL AND LON IS NOT NULL GROUP BY ALL
"""

WEIGHTED_LOAD_BY_DECADE_SQL = """
WITH r AS (SELECT CASE WHEN CAST(right(date, 2) AS INT) >= 69 THEN 1900 ELSE 2000 END + CAST(right(date, 2) AS INT) AS y, measure, value
           FROM port_crossings WHERE value IS NOT NULL),
     d AS (SELECT (y // 10 * 10) || 's' AS DECADE,
                  coalesce(sum(value) FILTER (measure = 'Pedestrians'), 0)::BIGINT AS PEDESTRIANS,
                  coalesce(sum(value) FILTER (measure = 'Personal Vehicles'), 0)::BIGINT AS PERSONAL_VEHICLES,
                  coalesce(sum(value) FILTER (measure = 'Buses'), 0)::BIGINT AS BUSES,
                  coalesce(sum(value) FILTER (measure = 'Trucks'), 0)::BIGINT AS TRUCKS,
                  coalesce(sum(value) FILTER (measure = 'Trains'), 0)::BIGINT AS TRAINS
           FROM r GROUP BY 1),
     w AS (SELECT *, (PEDESTRIANS + 2 * PERSONAL_VEHICLES + 3 * BUSES + 4 * TRUCKS + 5 * TRAINS)::DOUBLE AS WEIGHTED_LOAD FROM d)
SELECT *, avg(WEIGHTED_LOAD) OVER () AS MEAN_LOAD FROM w
"""

PEAK_GAP_TOP10_SQL = f"""
WITH m AS (SELECT BORDER, PORT, STATE, DATE, sum(CAST(round(ENTRY_NUM * 1e6) AS BIGINT)) AS e FROM ({_ROW_CLEAN}) GROUP BY ALL),
     p AS (SELECT BORDER, PORT, STATE, max(e) FILTER (DATE = (SELECT max(DATE) FROM m)) AS now, max(e) AS peak FROM m GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY BORDER ORDER BY peak / now DESC, PORT, STATE) AS n FROM p WHERE now IS NOT NULL),
     c AS (SELECT BORDER, n, unnest([{{i: 'PORT', v: PORT}}, {{i: 'STATE', v: STATE}}, {{i: 'CURRENT', v: now::VARCHAR}},
                                     {{i: 'PEAK', v: peak::VARCHAR}}]) AS c FROM r WHERE n <= 10)
SELECT BORDER, c.i AS ITEM, {", ".join(f"max(c.v) FILTER (n = {k}) AS TOP_{k}" for k in range(1, 11))} FROM c GROUP BY 1, 2
"""

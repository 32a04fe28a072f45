"""Relational publication: typed, key-checked tables in a database reached over JDBC.

The rows to load are the first ``limit`` accepted delivered lines in (file_name,
line_number) order, numbered 1..n without a global window, with NaN turned into NULL.

Loading is all or nothing: every gate check runs first; the three tables are written
to staging names (dimensions first), and only then swapped in by one transaction over a
single connection. Connection settings always come from the caller.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import quality
from contrail.operators.cleaning import add_surrogate_key, running_offsets
from contrail.operators.joins import broadcast_if_small
from contrail.schemas import FLIGHT_NAMES
from contrail.session import checkpoint_root
from contrail.sources import delivered_csv, tables

log = logging.getLogger(__name__)

FIRST_FLIGHTS = 500_000

# Column types of the relational schema (lengths as declared by the typed model).
COLUMN_TYPES = {
    "airlines": "iata_code VARCHAR(2), airline VARCHAR(100)",
    "airports": ("iata_code VARCHAR(5), airport VARCHAR(200), city VARCHAR(100), "
                 "state VARCHAR(2), country VARCHAR(50)"),
    "flights": ("year SMALLINT, month SMALLINT, day SMALLINT, day_of_week SMALLINT, "
                "airline VARCHAR(2), tail_number VARCHAR(10), origin_airport VARCHAR(5), "
                "destination_airport VARCHAR(5), diverted SMALLINT, cancelled SMALLINT, "
                "cancellation_reason VARCHAR(1)"),
}
KEYS = {
    "airlines": ["PRIMARY KEY (iata_code)"],
    "airports": ["PRIMARY KEY (iata_code)"],
    "flights": ["PRIMARY KEY (id)",
                "FOREIGN KEY (airline) REFERENCES airlines (iata_code)",
                "FOREIGN KEY (origin_airport) REFERENCES airports (iata_code)",
                "FOREIGN KEY (destination_airport) REFERENCES airports (iata_code)"],
}


def rows_to_load(lines: DataFrame, limit: int = FIRST_FLIGHTS) -> DataFrame:
    """id, then the 31 typed flight columns, for the first ``limit`` accepted lines in
    (file_name, line_number) order.

    Only the files that hold those lines are numbered: accepted lines are counted per
    file (one small aggregate), running totals over the files in name order show which
    files start below the limit, and only their lines are numbered.
    """
    accepted = delivered_csv.accepted_rows(delivered_csv.parse_lines(lines))
    checkpoint_root(lines.sparkSession)
    # One row per delivered file; checkpointed so that the offsets, the size checks and
    # the final numbering do not parse every line again.
    per_file = accepted.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    starts = running_offsets(per_file, ["file_name"], "_n", name="_start")
    needed = broadcast_if_small(
        starts.where(F.col("_start") < limit).select("file_name").checkpoint())
    # Parse again only the files that hold the first lines; they are the first files in
    # name order, so numbering their accepted lines from 1 gives the ids. The numbering is
    # range-partitioned, so one very large file is still spread over many tasks.
    first_files = lines.join(needed, "file_name", "left_semi")
    # Checkpointed (bounded by the first files) so that the numbering's passes read it
    # instead of parsing again.
    kept = delivered_csv.accepted_rows(delivered_csv.parse_lines(first_files)).checkpoint()
    keyed = add_surrogate_key(kept, ["file_name", "line_number"], name="id")
    keyed = keyed.where(F.col("id") <= limit)
    return quality.nan_to_null_columns(keyed.select("id", *FLIGHT_NAMES))


def relational_publish(spark: SparkSession, root: str) -> DataFrame:
    """The flight rows that the relational load takes from the tables in ``root``. The load's gate
    runs over them; what it finds is logged, and :func:`publish` would refuse to write."""
    rows = rows_to_load(tables.flight_files(spark, root))
    try:
        quality.gate(gate_checks(rows, tables.airlines(spark, root), tables.airports(spark, root)))
    except quality.QualityGateError as found:
        log.warning("these rows would not be published: %s", found)
    return rows


def gate_checks(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Key, reference and bound checks of the relational schema, as a report."""
    report = quality.quality_report(flights, airlines, airports)
    keep = ["not_null", "unique_key", "foreign_key", "max_length", "small_int"]
    return report.where(F.col("check_name").isin(keep))


def publish(spark: SparkSession, flights: DataFrame, airlines: DataFrame, airports: DataFrame,
            url: str, properties: dict[str, str]) -> None:
    """Check, then load the three tables into the database at ``url`` all or nothing. A failed
    check raises before the database is touched."""
    quality.gate(gate_checks(flights, airlines, airports))
    data = {"airlines": airlines.select("iata_code", "airline"),
            "airports": airports.select("iata_code", "airport", "city", "state", "country",
                                        "latitude", "longitude"),
            "flights": flights}
    for name in ("airlines", "airports", "flights"):
        (data[name].write.mode("overwrite")
         .option("createTableColumnTypes", COLUMN_TYPES[name])
         .jdbc(url, f"{name}_staging", properties=properties))
    _swap_in(spark, url, properties)


def _swap_in(spark: SparkSession, url: str, properties: dict[str, str]) -> None:
    """Replace the live tables by the staged ones in one transaction."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for name in ("flights", "airports", "airlines"):
            stmt.execute(f"DROP TABLE IF EXISTS {name}")
        for name in ("airlines", "airports", "flights"):
            stmt.execute(f"ALTER TABLE {name}_staging RENAME TO {name}")
            for i, key in enumerate(KEYS[name]):
                stmt.execute(f"ALTER TABLE {name} ADD CONSTRAINT {name}_k{i} {key}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, lower: int = 0, upper: int = 0,
               partitions: int = 1) -> DataFrame:
    """Read a published table in parallel, split on a numeric column's range."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions,
                               properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def questions_from_database(spark: SparkSession, url: str, properties: dict[str, str],
                            partitions: int = 8) -> dict[str, DataFrame]:
    """Answer the analysis questions from the published relational copy.

    The flights table is read in ``partitions`` parallel ranges of its ``id`` key (the
    bounds come from one small MIN/MAX query); the dimension lists are read whole. The
    questions are the same operators that run on the Parquet tables.
    """
    from contrail.operators import questions

    bounds = spark.read.jdbc(url, "(SELECT MIN(id) AS lo, MAX(id) AS hi FROM flights) b",
                             properties=properties).first()
    lo, hi = int(bounds.lo or 0), int(bounds.hi or 0)
    flights = read_table(spark, url, "flights", properties, "id", lo, hi + 1, partitions)
    return {
        "top_routes": questions.top_routes(flights),
        "top_cancelling_airlines": questions.top_cancelling_airlines(flights),
        "cancellations_by_reason": questions.cancellations_by_reason(flights),
        "avg_delay_by_month": questions.avg_delay_by_month(flights),
        "top_weather_airports": questions.top_weather_airports(flights),
        "worst_delay_per_airline": questions.worst_delay_per_airline(flights),
        "first_departures": questions.first_departures(flights),
    }

"""Data-quality checks that gate every load.

Each check yields rows of ``(table_name, check_name, column_name, violations, passed)``.
Per table, all row-level checks run in one aggregation pass; the foreign-key checks look
codes up in broadcast, de-duplicated code lists. :func:`gate` raises before any write
when a check fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import nan_to_null
from contrail.operators.joins import broadcast_if_small
from contrail.schemas import (
    LENGTH_LIMITS, REQUIRED_COLUMNS, SMALL_INT_COLUMNS, SMALL_INT_MAX, SMALL_INT_MIN)

REPORT_SCHEMA = ("table_name string, check_name string, column_name string, "
                 "violations bigint, passed boolean")

NOT_NULL = {"airlines": ["iata_code", "airline"], "airports": ["iata_code", "airport"]}
UNIQUE_KEYS = {"airlines": "iata_code", "airports": "iata_code"}
# (flights column, dimension table) pairs that must resolve.
REFERENCES = [("airline", "airlines"), ("origin_airport", "airports"),
              ("destination_airport", "airports")]


class QualityGateError(RuntimeError):
    pass


def _row(table: str, check: str, column: str | None, violations: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                    F.lit(column).cast("string").alias("column_name"),
                    violations.cast("long").alias("violations"))


def _explode(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    out = agg_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    return out.withColumn("passed", F.col("violations") == 0)


def _table_checks(name: str, df: DataFrame, fk_flags: dict[str, Column] | None = None
                  ) -> list[tuple[list[Column], list[Column]]]:
    """(aggregates, report rows) of the checks that one pass over ``df`` can answer."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    rows: list[Column] = [_row(name, "not_empty", None,
                               F.when(F.col("_rows") == 0, 1).otherwise(0))]
    for c in NOT_NULL.get(name, []):
        if c in df.columns:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_nn_{c}"))
            rows.append(_row(name, "not_null", c, F.col(f"_nn_{c}")))
    for table, c, limit in LENGTH_LIMITS:
        if table == name and c in df.columns:
            aggs.append(F.count_if(F.char_length(c) > limit).alias(f"_len_{c}"))
            rows.append(_row(name, "max_length", c, F.col(f"_len_{c}")))
    if name == "flights":
        for c in SMALL_INT_COLUMNS:
            if c in df.columns:
                out = (F.col(c) < SMALL_INT_MIN) | (F.col(c) > SMALL_INT_MAX)
                aggs.append(F.count_if(out).alias(f"_si_{c}"))
                rows.append(_row(name, "small_int", c, F.col(f"_si_{c}")))
    for c, flag in (fk_flags or {}).items():
        aggs.append(F.count_if(flag).alias(f"_fk_{c}"))
        rows.append(_row(name, "foreign_key", c, F.col(f"_fk_{c}")))
    return [(aggs, rows)]


def _code_list(dim: DataFrame, alias: str, dim_rows: int) -> DataFrame:
    """Distinct non-NULL dimension codes with a match flag, broadcast when the list
    (never longer than its dimension, ``dim_rows``) is small."""
    codes = (dim.where(F.col("iata_code").isNotNull()).select(F.col("iata_code").alias(alias))
             .distinct().withColumn(f"{alias}_hit", F.lit(True)))
    return broadcast_if_small(codes, rows=dim_rows)


def with_reference_flags(flights: DataFrame, airlines: DataFrame, airports: DataFrame
                         ) -> tuple[DataFrame, dict[str, Column]]:
    """Attach to each flight whether its airline and airports exist in the lists."""
    dims = {"airlines": airlines, "airports": airports}
    sizes = {name: df.count() for name, df in dims.items()}
    f = flights
    flags = {}
    for i, (col, dim_name) in enumerate(REFERENCES):
        if col not in f.columns:
            continue
        alias = f"_ref{i}"
        codes = _code_list(dims[dim_name], alias, sizes[dim_name])
        f = f.join(codes, f[col] == codes[alias], "left").drop(alias)
        flags[col] = F.col(col).isNotNull() & F.col(f"{alias}_hit").isNull()
    return f, flags


def quality_report(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """The full report: emptiness, required columns, NULL keys, key uniqueness,
    references and bounds, one row per (table, check, column)."""
    spark = flights.sparkSession
    inputs = {"flights": flights, "airlines": airlines, "airports": airports}
    parts = []
    required_rows = [(t, "required_column", c, 0 if c in inputs[t].columns else 1)
                     for t, cols in REQUIRED_COLUMNS.items() for c in cols]
    parts.append(spark.createDataFrame(
        [(t, k, c, v, v == 0) for t, k, c, v in required_rows], REPORT_SCHEMA))
    f_flagged, fk_flags = with_reference_flags(flights, airlines, airports)
    for name, df in inputs.items():
        source = f_flagged if name == "flights" else df
        for aggs, rows in _table_checks(name, source, fk_flags if name == "flights" else None):
            parts.append(_explode(source.agg(*aggs), rows))
    for name, key in UNIQUE_KEYS.items():
        df = inputs[name]
        if key not in df.columns:
            continue
        dup = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("_dups")))
        parts.append(_explode(dup, [_row(name, "unique_key", key, F.col("_dups"))]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gate(report: DataFrame) -> None:
    """Raise when any check failed. The report is a few dozen rows."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        desc = ", ".join(f"{r.table_name}.{r.check_name}({r.column_name})={r.violations}"
                         for r in failed)
        raise QualityGateError(f"quality checks failed: {desc}")


def foreign_key_violations(flights: DataFrame, airlines: DataFrame, airports: DataFrame
                           ) -> DataFrame:
    """Codes used by flights with no exactly equal dimension code, with their counts.

    Flights are first reduced to (column, code, count), a few thousand rows, and only
    those are checked against the lists.
    """
    used = flights.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c, _ in REFERENCES])).alias("u")).select("u.*")
    counts = (used.where(F.col("value").isNotNull()).groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("violations")))
    known = (airlines.select(F.lit("airlines").alias("_dim"), F.col("iata_code").alias("_code"))
             .unionByName(airports.select(F.lit("airports").alias("_dim"),
                                          F.col("iata_code").alias("_code")))
             .where(F.col("_code").isNotNull()).distinct())
    dim_of = F.when(F.col("column_name") == "airline", "airlines").otherwise("airports")
    counts = counts.withColumn("_dim", dim_of)
    known = broadcast_if_small(known)
    missing = counts.join(known, (counts["_dim"] == known["_dim"])
                          & (counts["value"] == known["_code"]), "left_anti")
    return missing.select("column_name", "value", "violations")


def duplicate_dimension_keys(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Dimension keys that are NULL or appear on two or more rows."""
    keys = (airlines.select(F.lit("airlines").alias("table_name"),
                            F.col("iata_code").alias("key_value"))
            .unionByName(airports.select(F.lit("airports").alias("table_name"),
                                         F.col("iata_code").alias("key_value"))))
    g = keys.groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))
    return g.where(F.col("key_value").isNull() | (F.col("occurrences") >= 2))


def column_bound_violations(flights: DataFrame, airlines: DataFrame, airports: DataFrame
                            ) -> DataFrame:
    """One row per checked column: the limit, values beyond it and the largest seen."""
    inputs = {"flights": flights, "airlines": airlines, "airports": airports}
    parts = []
    for name, df in inputs.items():
        aggs, rows = [], []
        for table, c, limit in LENGTH_LIMITS:
            if table != name:
                continue
            aggs += [F.count_if(F.char_length(c) > limit).alias(f"_v_{c}"),
                     F.max(F.char_length(c)).alias(f"_m_{c}")]
            rows.append((c, limit, f"_v_{c}", f"_m_{c}"))
        if name == "flights":
            for c in SMALL_INT_COLUMNS:
                aggs += [F.count_if((F.col(c) < SMALL_INT_MIN) | (F.col(c) > SMALL_INT_MAX))
                         .alias(f"_v_{c}"),
                         F.max(F.abs(F.col(c).cast("long"))).alias(f"_m_{c}")]
                rows.append((c, SMALL_INT_MAX, f"_v_{c}", f"_m_{c}"))
        structs = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                            F.lit(limit).cast("int").alias("limit_value"),
                            F.col(v).cast("long").alias("violations"),
                            F.col(m).cast("long").alias("max_seen"))
                   for c, limit, v, m in rows]
        parts.append(df.agg(*aggs).select(F.explode(F.array(*structs)).alias("r"))
                     .select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


NAN_COLUMNS = ["departure_delay", "arrival_delay", "taxi_out", "air_time"]


def nan_to_null_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in every double column (or the given ones); other columns
    are unchanged."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    return df.select(*[nan_to_null(c).alias(c) if c in targets else F.col(c)
                       for c in df.columns])

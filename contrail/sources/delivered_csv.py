"""Parsing delivered flight CSV files held as a table of text lines.

Input: one row per line, ``(file_name, line_number, line)``, line 1 being the file's
header. The rules:

* one leading byte-order mark is dropped from the header, one trailing carriage return
  from every line; fields are split on commas (never quoted);
* fields bind to the 31 flight columns by header name, case-insensitively, so files may
  order their columns freely;
* blank lines are skipped; the missing-value markers below become NULL;
* integer columns accept integral decimals (``2.0`` is 2);
* a line is rejected when its field count differs from its header's (``field_count``)
  or when a numeric field is not a number, or not integral for an integer column
  (``bad_value``).

Everything is expressed with built-in functions: each file's header becomes one row of
column positions, broadcast (behind a size check) to the line scan, and every field is
picked with ``try_element_at``. No Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.joins import broadcast_if_small, materialize_small
from contrail.schemas import FLIGHT_COLUMNS, FLIGHT_NAMES
from contrail.session import checkpoint_root

# Field texts read as missing values (case as written), as pandas' CSV reader does.
MISSING_MARKERS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
                   "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
                   "1.#QNAN", "-1.#QNAN"]

BOM = "\ufeff"  # byte-order mark some deliveries start with


#: A plain decimal number; the cast alone would also take ``10F``, ``0x1p3`` or ``NaN``.
NUMBER = r"^[ ]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ ]*$"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)) \
        .otherwise(line)


def strip_bom(text: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.when(text.startswith(BOM), text.substr(F.lit(2), F.length(text))).otherwise(text)


def is_blank(text: Column) -> Column:
    return F.trim(text) == ""


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: the lower-cased header names and the 1-based position of each
    flight column in them (0 when absent)."""
    h = lines.where(F.col("line_number") == 1).select(
        "file_name", F.split(F.lower(strip_bom(strip_cr(F.col("line")))), ",", -1)
        .alias("header"))
    return h.selectExpr("file_name", "header", *[
        f"CAST(array_position(header, {_sql_text(n)}) AS INT) AS _pos_{n}"
        for n in FLIGHT_NAMES])


def _typed_sql(name: str, dtype: T.DataType) -> tuple[str, str | None]:
    """(typed value, is-bad flag) of one field as SQL text, picked from the cleaned text
    array and the array of the same fields parsed as numbers."""
    pos = f"_pos_{name}"
    raw = f"(CASE WHEN {pos} > 0 THEN try_element_at(_clean, {pos}) END)"
    if isinstance(dtype, T.StringType):
        return f"{raw} AS {name}", None
    d = f"(CASE WHEN {pos} > 0 THEN try_element_at(_num, {pos}) END)"
    if isinstance(dtype, T.IntegerType):
        ok = f"({d} BETWEEN -2147483648 AND 2147483647 AND {d} = floor({d}))"
        return (f"CASE WHEN {ok} THEN CAST({d} AS INT) END AS {name}",
                f"({raw} IS NOT NULL AND NOT coalesce({ok}, false))")
    return f"{d} AS {name}", f"({raw} IS NOT NULL AND {d} IS NULL)"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every non-header, non-blank line.

    Returns ``file_name, line_number, line, reason`` (NULL when accepted) and the 31
    typed flight columns (meaningful for accepted lines only). Missing-value markers are
    cleared and numbers parsed once per field array, then each column picks its field
    by the position its file's header gives it. The projection is handed to Spark as
    SQL text, which keeps planning cheap for its hundreds of expressions.
    """
    n_files = lines.where(F.col("line_number") == 1).count()
    hdr = broadcast_if_small(headers(lines).withColumn("_n_header", F.size("header"))
                             .drop("header"), rows=n_files)
    body = lines.where(F.col("line_number") > 1).withColumn("_text", strip_cr(F.col("line")))
    body = body.where(~is_blank(F.col("_text")))
    markers = ", ".join(_sql_text(m) for m in MISSING_MARKERS)
    body = body.selectExpr(
        "file_name", "line_number", "line", "size(split(_text, ',', -1)) AS _n_fields",
        f"transform(split(_text, ',', -1), x -> CASE WHEN x IN ({markers}) THEN NULL "
        "ELSE x END) AS _clean")
    body = body.selectExpr("*", f"transform(_clean, x -> CASE WHEN x RLIKE '{NUMBER}' THEN try_cast(x AS DOUBLE) END) AS _num")
    j = body.join(hdr, "file_name", "left")
    typed, bad_flags = [], []
    for name, dtype in FLIGHT_COLUMNS:
        value, bad = _typed_sql(name, dtype)
        typed.append(value)
        if bad is not None:
            bad_flags.append(bad)
    reason = ("CASE WHEN NOT coalesce(_n_fields = _n_header, false) THEN 'field_count' "
              f"WHEN {' OR '.join(bad_flags)} THEN 'bad_value' END AS reason")
    return j.selectExpr("file_name", "line_number", "line", reason, *typed)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Typed flight rows of accepted lines: the 31 columns, then file_name, line_number."""
    return parsed.where(F.col("reason").isNull()).select(*FLIGHT_NAMES, "file_name",
                                                         "line_number")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines with the reason: ``file_name, line_number, reason, line``."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_number", "reason", "line")


def header_column_check(lines: DataFrame, required: list[str],
                        kpi_columns: list[str]) -> DataFrame:
    """Per delivered file: header width, missing required and KPI columns, whether the
    columns are out of declared order, and the number of non-blank data lines."""
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_number") == 1, F.col("line"))).alias("_h"),
        F.count_if((F.col("line_number") > 1) & ~is_blank(strip_cr(F.col("line"))))
        .alias("data_lines"))
    header = F.split(F.lower(strip_bom(strip_cr(F.col("_h")))), ",", -1)
    declared = F.array(*[F.lit(n) for n in FLIGHT_NAMES])
    positions = F.filter(F.transform(header, lambda x: F.array_position(declared, x)),
                         lambda p: p > 0)

    def missing(names: list[str]) -> Column:
        return F.array_sort(F.array_except(F.array(*[F.lit(n) for n in names]), header))

    return per_file.select(
        "file_name",
        F.size(header).cast("int").alias("n_columns"),
        missing(required).alias("missing_required"),
        missing(kpi_columns).alias("missing_for_kpis"),
        (positions != F.array_sort(positions)).alias("reordered"),
        F.col("data_lines").cast("long"))


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered CSV files from ``path`` (a folder or a glob) as the line table
    ``(file_name, line_number, line)`` that :func:`parse_lines` takes.

    ``file_name`` is the full path, so equal names in different folders stay apart. Large
    files are split over many tasks: every line is numbered within its split, and the line
    counts of a file's earlier splits are added. The lines are checkpointed first, because a
    second read might split the files differently. A file's leading byte-order mark is
    dropped here. A missing path fails the read.
    """
    checkpoint_root(spark)
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line")).checkpoint()
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    # One row per split of a file.
    splits = (lines.groupBy("file_name", "_split")
              .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))))
    return lines.join(materialize_small(splits), ["file_name", "_split"]).select(
        "file_name", (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_number"),
        "line")


def read_list_csv(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read a delivered list (airlines, airports) from headered CSV files.

    Every field is read as text, the header names are folded to lower case and bound by
    name to ``schema`` (columns may come in any order; absent ones are NULL), the
    missing-value markers become NULL, and values are cast to the declared types. A
    missing path fails the read.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    raw = raw.toDF(*[c.lower().lstrip(BOM).strip() for c in raw.columns])
    cleaned = raw.select(*[F.when(~F.col(c).isin(*MISSING_MARKERS), F.col(c)).alias(c)
                           for c in raw.columns])
    by_name = set(cleaned.columns)
    cols = []
    for field in schema.fields:
        if field.name not in by_name:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.col(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return cleaned.select(*cols)

"""Loading the tables from comma-separated export files.

Fields bind to the declared columns by position, so a header may repeat or
misname a column. The first line is always a header and may start with a
byte-order mark; lines may end in LF or CRLF; fields may be wrapped in double
quotes, with a doubled quote inside. Every field is first read as text, then
converted to its declared type with Spark's own casts: a field that holds
text but isn't a whole value of its type, and a line that does not split into the declared
number of fields, are kept and marked in ``load_error`` instead of failing
the load or turning silently into null. An empty field, quoted or not, reads
as null. Text is otherwise kept as written: the reports compare Y/N flags and
transaction types without regard to case or surrounding blanks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.sources.tables import EXPORT_SCHEMAS, TABLE_NAMES, table_columns

CORRUPT = "_corrupt_record"

# What a field must look like before it is converted: Spark would read `2023` as a date,
# ignore text after one, and round a number with too many places.
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
WHOLE_PATTERN = "[+-]?[0-9]+"


def value_pattern(kind: str) -> str:
    """The form of a value of a declared type. A decimal may have more places only if they are zeros."""
    if kind == "date":
        return DATE_PATTERN
    scale = re.fullmatch(r"decimal\([0-9]+,([0-9]+)\)", kind)
    return rf"[+-]?([0-9]+\.?|[0-9]*\.[0-9]{{1,{scale[1]}}}0*)" if scale else WHOLE_PATTERN

# Clock times written as H:mm or H:mm:ss text; 0:00 and 24:00 are both midnight.
CLOCK_PATTERN = r"^\s*([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?\s*$"

# Columns held as seconds after midnight, written in the files as clock times.
CLOCK_COLUMNS = {"shifts": ("start_time", "end_time")}

# Money that the source database stored as whole numbers.
INTEGER_MONEY = {"ingredients": ("ing_price",), "staff": ("hourly_rate",)}


def _declared_types(table: str) -> dict[str, str]:
    fields = re.split(r",(?![^()]*\))", EXPORT_SCHEMAS[table])
    pairs = (field.strip().split(" ", 1) for field in fields)
    return {name: kind.strip() for name, kind in pairs}


def _clock_seconds(text: Column) -> Column:
    h = F.regexp_extract(text, CLOCK_PATTERN, 1)
    m = F.regexp_extract(text, CLOCK_PATTERN, 2)
    s = F.regexp_extract(text, CLOCK_PATTERN, 4)
    hours, minutes = h.try_cast("int"), m.try_cast("int")
    seconds = F.when(s == "", F.lit(0)).otherwise(s.try_cast("int"))
    ok = text.rlike(CLOCK_PATTERN) & (hours <= 24) & (minutes < 60) & (seconds < 60)
    total = (hours * 3600 + minutes * 60 + seconds) % 86400
    return F.when(ok, total)


def _convert(table: str, name: str, kind: str, text: Column, integer_money: bool) -> Column:
    if name in CLOCK_COLUMNS.get(table, ()):
        return _clock_seconds(text)
    if kind == "string":
        return text
    trimmed = F.trim(text)
    value = F.when(trimmed.rlike(rf"^(?:{value_pattern(kind)})\z"), trimmed.try_cast(kind))
    if integer_money and name in INTEGER_MONEY.get(table, ()):
        value = F.round(value, 0).cast(kind)
    return value


def _load_error(
    table: str, raw: Callable[[str], Column], typed: Callable[[str], Column], malformed: Column
) -> Column:
    """What is wrong with a row, from its fields as text and as converted; null for a clean row."""
    columns, types = table_columns(table), _declared_types(table)
    failed = [
        F.when(raw(c).isNotNull() & typed(c).isNull(), F.lit(c))
        for c in columns
        if types[c] != "string" or c in CLOCK_COLUMNS.get(table, ())
    ]
    bad_fields = F.concat_ws(", ", *failed) if failed else F.lit("")
    # The blank-line check uses every field, so every read parses whole lines
    # and Spark can compare each line's field count with the schema; a scan
    # pruned to a few columns would not notice a short line.
    blank = F.coalesce(*[raw(c) for c in columns]).isNull()
    return (
        F.when(malformed, F.lit("malformed line"))
        .when(blank, F.lit("blank line"))
        .when(bad_fields != "", F.concat(F.lit("bad value in "), bad_fields))
    )


def load_csv(
    spark: SparkSession,
    path: str,
    table: str,
    integer_money: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Rows of one table from CSV files at ``path``, typed by the declared schema.

    Adds ``load_error``: null for a clean row, else ``malformed line``,
    ``blank line`` or the names of the fields whose text did not convert.
    ``multi_line`` allows line breaks inside quoted fields; it reads each file
    in one task, so leave it off for large files that do not need it.
    ``integer_money`` rounds package prices and hourly rates to whole units,
    as the source database did.
    """
    columns = table_columns(table)
    types = _declared_types(table)
    raw_schema = ", ".join(f"`{c}` string" for c in columns) + f", `{CORRUPT}` string"
    raw = (
        spark.read.schema(raw_schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .csv(path)
    )
    typed = [_convert(table, c, types[c], F.col(f"`{c}`"), integer_money).alias(c) for c in columns]
    staged = raw.select(
        *[F.col(f"`{c}`") for c in columns],
        *[t.alias(f"_typed_{c}") for t, c in zip(typed, columns)],
        F.col(CORRUPT),
    )
    error = _load_error(
        table, lambda c: F.col(f"`{c}`"), lambda c: F.col(f"_typed_{c}"), F.col(CORRUPT).isNotNull()
    )
    return staged.select(*[F.col(f"_typed_{c}").alias(c) for c in columns], error.alias("load_error"))


def load_csv_folder(
    spark: SparkSession,
    folder: str,
    file_names: dict[str, str] | None = None,
    integer_money: bool = False,
    multi_line: bool = False,
) -> dict[str, DataFrame]:
    """Every table from ``folder``, read from ``<table>.csv`` unless ``file_names``
    maps a table to another file or folder name."""
    names = file_names or {t: f"{t}.csv" for t in TABLE_NAMES}
    root = folder.rstrip("/")
    return {
        table: load_csv(spark, f"{root}/{name}", table, integer_money=integer_money, multi_line=multi_line)
        for table, name in names.items()
    }


def load_summary(loaded: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows loaded clean and rows marked with a load error."""
    counts = [
        df.agg(
            F.count_if(F.col("load_error").isNull()).cast("bigint").alias("rows_loaded"),
            F.count_if(F.col("load_error").isNotNull()).cast("bigint").alias("rows_rejected"),
        ).select(F.lit(table).alias("table_name"), "rows_loaded", "rows_rejected")
        for table, df in loaded.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def load_records(records: DataFrame, integer_money: bool = False, tables: Iterable[str] = EXPORT_SCHEMAS) -> DataFrame:
    """Typed rows of all tables from the raw records of their export files.

    ``records`` has ``table_name``, ``record_no`` (1 is a file's header) and
    ``record``, the text of one record, which may span lines. Returns one row per
    record after the headers: ``table_name``, ``load_error`` as in ``load_csv``
    (an unclosed quote is a malformed line), and for every table a struct of its
    name with the typed fields, null on other tables' records. Records are parsed
    one by one in a single pass, so a large file is spread over tasks. Records of
    tables other than ``tables`` are marked as unknown.
    """
    options = {"quote": '"', "escape": '"', "multiLine": "true", "columnNameOfCorruptRecord": CORRUPT}
    line = F.regexp_replace("record", r"\r?\n?\z", "")
    lines = records.where("record_no > 1").select("table_name", line.alias("line"))
    raw, typed, errors = [], [], F.when(F.trim(F.coalesce("line", F.lit(""))) == "", F.lit("blank line"))
    unclosed = F.length(F.regexp_replace("line", '[^"]', "")) % 2 == 1
    for table in tables:
        columns, types = table_columns(table), _declared_types(table)
        own = F.col("table_name") == table
        schema = ", ".join(f"`{c}` string" for c in [*columns, CORRUPT])
        raw.append(F.when(own, F.from_csv("line", schema, options)).alias(f"_raw_{table}"))
        fields = [_convert(table, c, types[c], F.col(f"_raw_{table}.{c}"), integer_money).alias(c) for c in columns]
        typed.append(F.when(own, F.struct(*fields)).alias(table))
        malformed = unclosed | F.col(f"_raw_{table}.{CORRUPT}").isNotNull()
        error = _load_error(table, lambda c, t=table: F.col(f"_raw_{t}.{c}"), lambda c, t=table: F.col(f"{t}.{c}"), malformed)
        errors = errors.when(own, error)
    staged = lines.select("*", *raw).select("*", *typed)
    return staged.select("table_name", errors.otherwise("unknown table").alias("load_error"), *tables)


def load_export(records: DataFrame, table: str) -> DataFrame:
    """The typed rows of one table from the raw records of its export files; faulty records are left out."""
    loaded = load_records(records.where(F.col("table_name") == table), tables=[table])
    return loaded.where(F.col("load_error").isNull()).select(f"{table}.*")


def record_summary(loaded: DataFrame) -> DataFrame:
    """Per table of ``load_records``: rows loaded clean and rows marked with a load error."""
    return loaded.groupBy("table_name").agg(
        F.count_if(F.col("load_error").isNull()).alias("rows_loaded"),
        F.count_if(F.col("load_error").isNotNull()).alias("rows_rejected"),
    )

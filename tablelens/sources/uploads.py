"""Uploaded files: reader choice, CSV parsing from raw lines, typing and per-file profiles.

Uploaded CSV files arrive as one row per physical line ``(file_name, line_no, line)``.
Parsing is expressed with DataFrame operations, so files are parsed in parallel and a
large upload is just more rows:

* a line starts a new record unless a quoted field is still open; each line either sets
  that state, keeps it or turns it over, so running sums give it for every line;
* a running count of record starts numbers the records; lines are grouped by it
  (a record spans one or a few lines);
* a record's fields come from one regular expression that honours quoted fields,
  doubled quotes and quoted line breaks.

The running sums are windows over blocks of lines, so one huge file is spread over many
tasks.  What a block does to the open quote, and how many records it starts for either
state before it, is one small row; running sums over those rows join the blocks up.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import materialize

# Cell texts the reader treats as missing (pandas' default NA tokens), exactly as written.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# The inside of a quoted field (doubled quotes stand for one), and a whole field: quoted,
# with what follows up to the comma, or plain.  All repeats are possessive, so that long
# fields need no stack.
QUOTED = r'[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:"{QUOTED}"[^,]*+|(?!")[^,]*+)'
# Fields of a record that has a comma put before it; a quote left open runs as plain text.
FIELD_PATTERN = rf',("{QUOTED}"[^,]*+|[^,]*+)'
# Lines that leave a quoted field open, when they begin outside of and within one.
OPENED = rf'^(?:{FIELD},)*+"{QUOTED}$'
STILL_OPEN = rf'^{QUOTED}(?:$|"[^,]*+,(?:{FIELD},)*+"{QUOTED}$)'

BLOCK_LINES = 100_000  # lines of a file that one task orders

# Value shapes used to type a column (applied to values with surrounding spaces removed).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
BOOLEAN_VALUES = ["True", "TRUE", "true", "False", "FALSE", "false"]
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"

READERS = {".csv": "csv", ".xlsx": "excel", ".xls": "excel"}
KIND_OF_TYPE = {"bigint": "numeric", "double": "numeric", "string": "categorical", "timestamp": "datetime",
                "boolean": "boolean"}


def extension(file_name: Column) -> Column:
    """Lower-cased text from the last dot of the last path segment; empty without a dot."""
    segment = F.substring_index(file_name, "/", -1)
    dot = F.regexp_extract(segment, r"(\.[^.]*)$", 1)
    return F.lower(dot)


def load_table(files: DataFrame) -> DataFrame:
    """Reader per distinct ``file_name`` by extension; unsupported files get an error text
    instead of stopping the job."""
    ext = extension(F.col("file_name"))
    reader = F.element_at(F.create_map(*[x for k, v in READERS.items() for x in (F.lit(k), F.lit(v))]), ext)
    return files.select("file_name").distinct().select(
        "file_name", ext.alias("extension"), reader.alias("reader"),
        F.when(reader.isNull(), F.concat(F.lit("Unsupported format: "), ext)).alias("error"),
    )


def csv_lines(lines: DataFrame) -> DataFrame:
    """Lines of ``.csv`` files, less one trailing carriage return and a leading byte-order mark."""
    csv = lines.where(extension(F.col("file_name")) == ".csv")
    text = F.regexp_replace("line", r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    return csv.select("file_name", "line_no", text.alias("text"))


def csv_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Records of every CSV file: ``(file_name, record_seq, first_line_no, raw, fields, n_fields)``.

    ``record_seq`` is 1 for the header and counts records in file order; blank lines
    outside quotes are not records.
    """
    cl = csv_lines(lines).withColumn("_block", F.floor((F.col("line_no") - 1) / block_lines))
    outside, within = F.col("text").rlike(OPENED).cast("int"), F.col("text").rlike(STILL_OPEN).cast("int")
    w = Window.partitionBy("file_name", "_block").orderBy("line_no")
    up_to, earlier = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    # a line with the same outcome from both states sets it; turns since then are counted from there
    set_to = F.when(F.col("_outside") == F.col("_within"), F.col("_outside") + F.col("_turned"))
    states = (
        cl.withColumns({"_outside": outside, "_within": within})
        .withColumn("_turn", (F.col("_outside") > F.col("_within")).cast("int"))
        .withColumn("_turned", F.sum("_turn").over(up_to))
        .withColumn("_set", set_to)
        .withColumns({"_was_set": F.last("_set", ignorenulls=True).over(earlier),
                      "_was_turned": F.coalesce(F.last("_turned").over(earlier), F.lit(0))})
    )

    def starts_record(before: Column) -> Column:
        """Whether a line starts a record, given the state (1: a quote is open) before its block."""
        return ((F.coalesce("_was_set", before) + F.col("_was_turned")) % 2 == 0) & (F.col("text") != "")

    by_block = Window.partitionBy("file_name").orderBy("_block")
    blocks_up_to, blocks_earlier = by_block.rowsBetween(Window.unboundedPreceding, 0), by_block.rowsBetween(Window.unboundedPreceding, -1)
    block_set = F.max_by("_set", F.when(F.col("_set").isNotNull(), F.col("line_no")))
    blocks = (
        states.groupBy("file_name", "_block").agg(
            block_set.alias("_s"), F.sum("_turn").alias("_t"),
            F.count_if(starts_record(F.lit(0))).alias("_n0"), F.count_if(starts_record(F.lit(1))).alias("_n1"))
        .withColumn("_ts", F.sum("_t").over(blocks_up_to))
        .withColumn("_before", (F.coalesce(F.last(F.col("_s") + F.col("_t") + F.col("_ts"), ignorenulls=True).over(blocks_earlier), F.lit(0))
                                + F.coalesce(F.last("_ts").over(blocks_earlier), F.lit(0))) % 2)
        .withColumn("_records", F.coalesce(F.sum(F.when(F.col("_before") == 0, F.col("_n0")).otherwise(F.col("_n1"))).over(blocks_earlier), F.lit(0)))
        .select("file_name", "_block", "_before", "_records")
    )
    placed = states.join(blocks, ["file_name", "_block"])
    is_open = (F.coalesce("_was_set", "_before") + F.col("_was_turned")) % 2 == 1
    starts = placed.where(is_open | (F.col("text") != "")).withColumn(
        "record_seq", F.col("_records") + F.sum(starts_record(F.col("_before")).cast("long")).over(up_to))
    records = starts.groupBy("file_name", "record_seq").agg(
        F.min("line_no").alias("first_line_no"),
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_lines"),
    )
    raw = F.array_join(F.transform("_lines", lambda r: r["text"]), "\n")
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), "raw"), F.lit(FIELD_PATTERN), 1), lambda f: _unquote_expr(f))
    return records.select("file_name", "record_seq", "first_line_no", raw.alias("raw")).withColumn(
        "fields", fields
    ).withColumn("n_fields", F.size("fields"))


def _unquote_expr(f: Column) -> Column:
    inner = F.regexp_extract(f, f'^"({QUOTED})"', 1)
    rest = F.substring(f, F.length(inner) + 3, F.length(f))
    return F.when(f.rlike(f'^"{QUOTED}"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(f)


def _parsed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers, body): header names per file and every later record with its number.

    Takes lines, or their records where several results need them (see ``parse_once``).
    """
    rec = lines if "fields" in lines.columns else csv_records(lines)
    headers = rec.where(F.col("record_seq") == 1).select(
        "file_name", F.col("fields").alias("header"), F.col("n_fields").alias("expected_fields")
    )
    body = rec.where(F.col("record_seq") > 1).withColumn("record_no", F.col("record_seq") - 1)
    return headers, body.join(headers, "file_name")


def parse_once(lines: DataFrame) -> DataFrame:
    """Records written to the shared folder, so that they are not parsed again for every use."""
    return lines if "fields" in lines.columns else materialize(csv_records(lines))


def header_columns(headers: DataFrame) -> DataFrame:
    """``(file_name, column_no, column_name)``, ``column_no`` from 1."""
    return headers.select("file_name", F.posexplode("header").alias("_p", "column_name")).select(
        "file_name", (F.col("_p") + 1).cast("int").alias("column_no"), "column_name"
    )


def read_csv_cells(lines: DataFrame) -> DataFrame:
    """One row per record and header column of every CSV file; missing-value tokens are null.

    Records with more fields than the header produce no cells (see ``csv_bad_records``);
    shorter records have null in the columns they lack.
    """
    _, body = _parsed(lines)
    kept = body.where(F.col("n_fields") <= F.col("expected_fields"))
    cells = kept.select(
        "file_name", F.col("record_no").cast("long").alias("record_no"), "fields",
        F.posexplode("header").alias("_p", "column_name"),
    )
    value = F.when(F.col("_p") < F.size("fields"), F.element_at("fields", F.col("_p") + 1))
    value = F.when(~value.isin(*NA_TOKENS), value)
    return cells.select(
        "file_name", "record_no", (F.col("_p") + 1).cast("int").alias("column_no"), "column_name", value.alias("value")
    )


def read_cell(value: Column, kind: str) -> Column:
    """A cell as a value of its column's type; null where the text is no such value.

    Surrounding spaces count in text columns only; a date alone means midnight.
    """
    if kind == "string":
        return value
    text = F.trim(value)
    if kind == "boolean":
        return F.when(text.isin(*BOOLEAN_VALUES), F.lower(text) == "true")
    pattern = {"bigint": INTEGER_PATTERN, "double": DECIMAL_PATTERN, "timestamp": TIMESTAMP_PATTERN}[kind]
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz" if kind == "timestamp" else kind))


def typed_table(lines: DataFrame, columns: list[tuple[str, str, str]]) -> DataFrame:
    """The kept records of every CSV file with one given header, as one wide, typed table.

    ``columns`` holds a header name, the name it gets here and its type, in header order.
    A present cell that cannot be read as its column's type is null and is counted in the
    record's ``n_unreadable``; it costs neither the record nor the column's type.
    """
    _, body = _parsed(lines)
    kept = body.where((F.col("header") == F.array(*[F.lit(h) for h, _, _ in columns])) & (F.col("n_fields") <= F.col("expected_fields")))
    present = F.transform("fields", lambda v: F.when(~v.isin(*NA_TOKENS), v))
    cells = [F.get(F.col("_cells"), F.lit(i)) for i in range(len(columns))]
    read = [read_cell(cell, kind) for cell, (_, _, kind) in zip(cells, columns)]
    unreadable = [(cell.isNotNull() & value.isNull()).cast("int") for cell, value in zip(cells, read)]
    return kept.select("file_name", F.col("record_no").cast("long").alias("record_no"), present.alias("_cells")).select(
        "file_name", "record_no", *[value.alias(name) for value, (_, name, _) in zip(read, columns)],
        reduce(add, unreadable).alias("n_unreadable"),
    )


def csv_bad_records(lines: DataFrame) -> DataFrame:
    """Records with more fields than their file's header, kept aside with their raw text."""
    _, body = _parsed(lines)
    return body.where(F.col("n_fields") > F.col("expected_fields")).select(
        "file_name", F.col("record_no").cast("long").alias("record_no"), F.col("first_line_no").cast("int").alias("first_line_no"),
        F.col("n_fields").cast("int").alias("n_fields"), F.col("expected_fields").cast("int").alias("expected_fields"), "raw",
    )


def _kind_checks(v: Column) -> dict[str, Column]:
    t = F.trim(v)
    return {
        "bigint": t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull(),
        "double": t.rlike(DECIMAL_PATTERN),
        "boolean": t.isin(*BOOLEAN_VALUES),
        "timestamp": t.rlike(TIMESTAMP_PATTERN),
    }


def column_types(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Per header column: the narrowest kind every present value fits, and present/missing counts."""
    checks = _kind_checks(F.col("value"))
    present = F.col("value").isNotNull()
    agg = cells.groupBy("file_name", "column_no").agg(
        F.count_if(present).alias("n_present"),
        F.count_if(~present).alias("n_missing"),
        *[F.count_if(present & ~c).alias(f"_bad_{k}") for k, c in checks.items()],
    )
    kind = (
        F.when(F.coalesce(F.col("n_present"), F.lit(0)) == 0, "double")
        .when(F.col("_bad_bigint") == 0, "bigint")
        .when(F.col("_bad_double") == 0, "double")
        .when(F.col("_bad_boolean") == 0, "boolean")
        .when(F.col("_bad_timestamp") == 0, "timestamp")
        .otherwise("string")
    )
    return header_columns(headers).join(agg, ["file_name", "column_no"], "left").select(
        "file_name", "column_no", "column_name", kind.alias("kind"),
        F.coalesce("n_present", F.lit(0)).cast("long").alias("n_present"),
        F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"),
    )


def csv_column_types(lines: DataFrame) -> DataFrame:
    """Type of every CSV column inferred from all its values, with present and missing counts."""
    lines = parse_once(lines)
    headers, _ = _parsed(lines)
    return column_types(read_csv_cells(lines), headers)


def csv_column_summary(lines: DataFrame) -> DataFrame:
    """Per CSV file and header column: inferred type, present and missing cells, missing %
    of the kept records, and distinct present values compared by their typed value."""
    lines = parse_once(lines)
    headers, _ = _parsed(lines)
    cells = read_csv_cells(lines)
    types = column_types(cells, headers)
    typed = cells.join(types.select("file_name", "column_no", "kind"), ["file_name", "column_no"]).select(
        "file_name", "column_no", typed_value(F.col("value"), F.col("kind")).alias("_typed"),
    )
    distinct = typed.where(F.col("_typed").isNotNull()).groupBy("file_name", "column_no", "_typed").agg(
        F.count(F.lit(1)).alias("_c")).groupBy("file_name", "column_no").agg(F.count(F.lit(1)).alias("distinct"))
    records = F.col("n_present") + F.col("n_missing")
    return types.join(distinct, ["file_name", "column_no"], "left").select(
        "file_name", "column_no", "column_name", "kind", F.col("n_present").alias("non_null"),
        F.col("n_missing").alias("missing"),
        F.when(records > 0, F.col("n_missing") * 100.0 / records).otherwise(F.lit(0.0)).alias("missing_pct"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
    )


def csv_preview(lines: DataFrame, n: int = 8) -> DataFrame:
    """Cells of the first ``n`` kept records of each file, numbered ``row_index`` from 0."""
    cells = read_csv_cells(lines)
    recs = cells.select("file_name", "record_no").distinct()
    first = recs.withColumn("_rn", F.row_number().over(Window.partitionBy("file_name").orderBy("record_no"))).where(
        F.col("_rn") <= n
    )
    return cells.join(first, ["file_name", "record_no"]).select(
        "file_name", (F.col("_rn") - 1).cast("int").alias("row_index"), "column_no", "column_name", "value"
    )


def typed_value(value: Column, kind: Column) -> Column:
    """Canonical text of a cell as its column's type reads it (null when missing)."""
    t = F.trim(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(kind == "bigint", t.try_cast("bigint").cast("string"))
        .when(kind == "double", (t.try_cast("double") + F.lit(0.0)).cast("string"))  # -0.0 + 0.0 is 0.0
        .when(kind == "boolean", F.lower(t))
        .when(kind == "timestamp", F.coalesce(t.try_cast("timestamp_ntz").cast("string"), t))
        .otherwise(value)
    )


def typed_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Columns and kept records of every CSV file, as ``tablelens.operators.filewise`` takes them."""
    headers, body = _parsed(lines)
    types = column_types(read_csv_cells(lines), headers)
    columns = types.select("file_name", "column_no", "column_name", kind_of_type(F.col("kind")).alias("kind"), F.col("kind").alias("data_type"),
                           F.col("n_present").alias("non_null"), F.col("n_missing").alias("missing"))
    kinds = types.groupBy("file_name").agg(F.transform(F.array_sort(F.collect_list(F.struct("column_no", "kind"))), lambda c: c["kind"]).alias("_kinds"))
    kept = body.where(F.col("n_fields") <= F.col("expected_fields")).join(kinds, "file_name")

    def present(i: Column) -> Column:
        field = F.get("fields", i)
        return F.when(~field.isin(*NA_TOKENS), field)

    texts = kept.select("file_name", "record_no", "_kinds", F.transform("_kinds", lambda kind, i: typed_value(present(i), kind)).alias("texts"))
    finite = lambda x: F.when(F.abs(x) < float("inf"), x)
    numbers = F.transform("_kinds", lambda kind, i: F.when(kind.isin("bigint", "double"), finite(F.get("texts", i).try_cast("double"))))
    return columns, texts.select("file_name", F.col("record_no").cast("long").alias("record_no"), "texts", numbers.alias("numbers"))


def csv_numeric_profile(lines: DataFrame) -> DataFrame:
    """Count, mean, std, extremes, exact quartiles and IQR outliers per numeric CSV column."""
    from tablelens.operators.numeric import fences, quartile_table

    lines = parse_once(lines)
    headers, _ = _parsed(lines)
    cells = read_csv_cells(lines)
    types = column_types(cells, headers).where(F.col("kind").isin("bigint", "double")).select("file_name", "column_no")
    long = cells.join(types, ["file_name", "column_no"]).select(
        "file_name", "column_name", F.trim("value").try_cast("double").alias("x")
    ).where(F.col("x").isNotNull())
    keys = ["file_name", "column_name"]
    t = fences(quartile_table(long, keys, few_groups=False))
    out = long.join(t.select(*keys, "lower_fence", "upper_fence"), keys).groupBy(*keys).agg(
        F.count_if((F.col("x") < F.col("lower_fence")) | (F.col("x") > F.col("upper_fence"))).alias("outliers")
    )
    return t.join(out, keys).select(
        *keys, F.col("n").cast("long").alias("count"), "mean", "std", "min", "q1", "median", "q3", "max",
        F.col("outliers").cast("long").alias("outliers"),
    )


def kind_of_type(kind: Column) -> Column:
    """Column kind of a reader's type; kinds stay as they are."""
    return F.coalesce(F.element_at(F.create_map(*[x for k, v in KIND_OF_TYPE.items() for x in (F.lit(k), F.lit(v))]), kind), kind)


def profile_files(cells: DataFrame, types: DataFrame) -> DataFrame:
    """Overview row per file from its cells ``(file_name, record_no, column_no, value)`` and
    column kinds ``(file_name, column_no, kind)``, where kinds are reader types or kinds."""
    kinds = types.select(
        "file_name", "column_no", kind_of_type(F.col("kind")).alias("_k"), "kind"
    )
    cols = kinds.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"),
        *[F.count_if(F.col("_k") == k).cast("int").alias(f"n_{k}") for k in ("numeric", "categorical", "datetime", "boolean")],
    )
    typed = cells.join(kinds, ["file_name", "column_no"]).withColumn("_tv", F.col("_typed"))
    records = typed.groupBy("file_name", "record_no").agg(
        F.array_sort(F.collect_list(F.struct("column_no", "_tv"))).alias("_row"),
        F.count_if(F.col("_missing")).alias("_m"),
    )
    per_file = records.groupBy("file_name", "_row").agg(F.count(F.lit(1)).alias("_c"), F.sum("_m").alias("_m")).groupBy(
        "file_name"
    ).agg(
        F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("_distinct"), F.sum("_m").alias("missing_cells")
    )
    out = cols.join(per_file, "file_name", "left").select(
        "file_name",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        "n_columns", "n_numeric", "n_categorical", "n_datetime", "n_boolean",
        (F.coalesce("n_rows", F.lit(0)) - F.coalesce("_distinct", F.lit(0))).cast("long").alias("duplicate_rows"),
        F.coalesce("missing_cells", F.lit(0)).cast("long").alias("missing_cells"),
    )
    cells_total = F.col("n_rows") * F.col("n_columns")
    return out.withColumn("missing_pct", F.when(cells_total > 0, F.col("missing_cells") * 100.0 / cells_total).otherwise(F.lit(0.0)))


def csv_upload_profile(lines: DataFrame) -> DataFrame:
    """Overview row per CSV file: kept records, columns per kind, duplicates, missing cells, bad records."""
    lines = parse_once(lines)
    _, body = _parsed(lines)
    columns, records = typed_records(lines)
    by_file = columns.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"),
        *[F.count_if(F.col("kind") == k).cast("int").alias(f"n_{k}") for k in ("numeric", "categorical", "datetime", "boolean")],
        F.sum("missing").alias("missing_cells"),
    )
    # records stay whole: one row each, with its cells in an array
    rows = records.groupBy("file_name", "texts").agg(F.count(F.lit(1)).alias("_c")).groupBy("file_name").agg(
        F.sum("_c").alias("n_rows"), F.sum(F.col("_c") - 1).alias("duplicate_rows"))
    bad = body.where(F.col("n_fields") > F.col("expected_fields")).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_bad"))
    out = by_file.join(rows, "file_name", "left").join(bad, "file_name", "left").na.fill(0, ["n_rows", "duplicate_rows", "n_bad"])
    cells = F.col("n_rows") * F.col("n_columns")
    return out.withColumn("missing_pct", F.when(cells > 0, F.col("missing_cells") * 100.0 / cells).otherwise(F.lit(0.0))).select(
        "file_name", "n_rows", "n_columns", "n_numeric", "n_categorical", "n_datetime", "n_boolean",
        "duplicate_rows", "missing_cells", "missing_pct", "n_bad",
    )

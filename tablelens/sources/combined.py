"""Folders of uploaded files as datasets: columns matched by name, their types widened.

Exports of one system change over time: a column is missing in some files, moved in others,
or holds text where it held numbers.  Here the files of a folder become one table all the
same.  A column gets the type that all its files share; integers and decimals together are
decimals, any other mix is text, so no cell is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.labels import readable_bytes
from tablelens.plans.sinks import write_tables
from tablelens.session import materialize
from tablelens.sources import uploads as U
from tablelens.sources import workbooks as X
from tablelens.sources.files import distinct_names

KINDS = ["bigint", "double", "boolean", "timestamp", "string"]
#: Types of workbook columns by the reader's name for their kind.
SHEET_KINDS = {"numeric": "double", "datetime": "timestamp", "boolean": "boolean", "categorical": "string"}


def folder_of(file_name: Column) -> Column:
    """The part before the last slash; empty without one."""
    return F.regexp_replace(file_name, "/?[^/]*$", "")


def upload_columns(records: DataFrame, sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Header columns and cells of all files, from ``uploads.parse_once`` and ``workbooks.read_sheets``.

    ``own`` is a column's kind in its file, null without a present cell; ``occurrence`` tells
    apart columns that share a name within a header.
    """
    headers, _ = U._parsed(records)
    cells = U.read_csv_cells(records)
    types = U.column_types(cells, headers).withColumn("own", F.col("kind"))
    kind = F.element_at(F.create_map(*[F.lit(x) for pair in SHEET_KINDS.items() for x in pair]), F.col("column_kind"))
    books = X.column_kinds(sheets).withColumns({"own": kind, "n_present": F.col("non_null"), "n_missing": F.col("missing")})
    names = ["file_name", "column_no", "column_name", "own", "n_present", "n_missing"]
    columns = types.select(*names).unionByName(books.select(*names)).withColumn("own", F.when(F.col("n_present") > 0, F.col("own")))
    same = Window.partitionBy("file_name", "column_name").orderBy("column_no")
    place = ["file_name", "record_no", "column_no", "value"]
    sheet_cells = sheets.where(F.col("record_no") > 0).withColumn("value", F.when(F.col("kind").isNotNull(), F.col("value")))
    return (columns.withColumns({"folder": folder_of(F.col("file_name")), "occurrence": F.row_number().over(same)}),
            cells.select(*place).unionByName(sheet_cells.select(*place)))


def dataset_columns(columns: DataFrame) -> DataFrame:
    """One row per folder, name and occurrence: the common ``kind``, its files, present cells and place in the table."""
    of = {k: F.count_if(F.col("own") == k).alias(f"_{k}") for k in KINDS}
    found = columns.groupBy("folder", "column_name", "occurrence").agg(
        F.count_distinct("file_name").alias("n_files"), F.sum("n_present").alias("n_present"), F.min("column_no").alias("first_no"), *of.values())
    typed = sum((F.col(f"_{k}") for k in KINDS), F.lit(0))
    kind = F.when(typed == 0, "double")
    for k in KINDS:
        kind = kind.when(F.col(f"_{k}") == typed, k)
    kind = kind.when(F.col("_bigint") + F.col("_double") == typed, "double").otherwise("string")
    same = F.element_at(F.create_map(*[x for k in KINDS for x in (F.lit(k), F.col(f"_{k}"))]), F.col("kind"))
    return found.withColumn("kind", kind).withColumn("n_converted", typed - same).drop(*[f"_{k}" for k in KINDS])


def column_report(columns: DataFrame, datasets: DataFrame, cells: DataFrame) -> DataFrame:
    """``datasets`` with missing cells and distinct values, the latter compared as values of the common kind."""
    keys = ["folder", "column_name", "occurrence"]
    by_file = columns.groupBy("folder", "file_name").agg(F.max(F.col("n_present") + F.col("n_missing")).alias("n"))
    records = by_file.groupBy("folder").agg(F.sum("n").alias("n_records"))
    kinds = columns.select("file_name", "column_no", *keys).join(datasets.select(*keys, "kind"), keys)
    values = cells.where(F.col("value").isNotNull()).join(kinds, ["file_name", "column_no"]).select(*keys, U.typed_value(F.col("value"), F.col("kind")).alias("v"))
    distinct = values.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("_n")).groupBy(*keys).agg(F.count("v").alias("distinct"))
    return datasets.join(records, "folder").join(distinct, keys, "left").select(
        *keys, "kind", "n_files", "n_converted", "n_present", (F.col("n_records") - F.col("n_present")).alias("n_missing"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"))


def write_datasets(spark: SparkSession, columns: DataFrame, datasets: DataFrame, cells: DataFrame, output: str) -> DataFrame:
    """Write each folder's records as a typed table under ``output``; returns ``(folder, path)`` of each.

    The returned list is what counts: a folder's table of an earlier run, with other columns, may still lie beside it.
    Folders without records have no table.

    Folders whose tables have the same columns and types are written together, as partitions ``folder=...``
    of one table, so the number of jobs is that of different layouts.  Columns stand in the order in which files
    first have them; repeated names get a number.  Beside them stand ``file_name`` and ``record_no``.  The
    records of a file that is listed twice are written once.
    """
    column = F.struct("first_no", "column_name", "occurrence", "kind")
    shape = F.transform(F.array_sort(F.collect_list(column)), lambda c: F.struct(c["column_name"].alias("name"), c["occurrence"].alias("occurrence"), c["kind"].alias("kind")))
    shapes = materialize(datasets.groupBy("folder").agg(shape.alias("shape")).withColumn("layout", F.sha2(F.to_json("shape"), 256).substr(1, 12)))
    slots = shapes.select("folder", "layout", F.posexplode("shape").alias("slot", "c")).select(
        "folder", "layout", "slot", F.col("c.name").alias("column_name"), F.col("c.occurrence").alias("occurrence"))
    placed = columns.select("file_name", "column_no", "folder", "column_name", "occurrence").join(slots, ["folder", "column_name", "occurrence"])
    entry, first = F.struct("slot", "value"), lambda e, i: (i == 0) | (F.get("v", i - 1)["slot"] != e["slot"])
    rows = materialize(cells.join(placed.select("file_name", "column_no", "folder", "layout", "slot"), ["file_name", "column_no"]).groupBy(
        "layout", "folder", "file_name", "record_no").agg(F.array_sort(F.collect_list(entry)).alias("v")).withColumn("v", F.map_from_entries(F.filter("v", first))))

    def table(layout: str, shape: list) -> DataFrame:
        names = distinct_names(["folder", *[c.name for c in shape]])[1:]
        values = [U.read_cell(F.element_at("v", F.lit(i)), c.kind).alias(name) for i, (c, name) in enumerate(zip(shape, names))]
        return rows.where(F.col("layout") == layout).select("folder", "file_name", "record_no", *values)

    filled = shapes.join(rows.select("folder").distinct(), "folder", "left_semi")
    found = filled.groupBy("layout").agg(F.first("shape").alias("shape")).collect()  # one row a layout
    write_tables(spark, {f"layout={r.layout}": table(r.layout, r["shape"]) for r in found}, output, partition_by=["folder"])
    return filled.select("folder", F.concat(F.lit(f"{output}/layout="), "layout").alias("path"))


def type_conflicts(columns: DataFrame, datasets: DataFrame) -> DataFrame:
    """Files whose own kind of a column differs from the kind it has in the folder's dataset."""
    keys = ["folder", "column_name", "occurrence"]
    return columns.join(datasets.select(*keys, "kind"), keys).where(F.col("own") != F.col("kind")).select(*keys, "file_name", F.col("own").alias("file_kind"), "kind")


def intake(lines: DataFrame, records: DataFrame, books: DataFrame, sheets: DataFrame) -> DataFrame:
    """One row per uploaded file: whether it can be read, its size and its shape.

    ``source`` tells which table it came in.  A CSV file must come as lines and a workbook as bytes; one whose
    content is no intact workbook is ``unreadable``, one of another format ``unsupported``, each with its error.
    A file without any line that could be a header has no columns and no records.
    """
    headers, body = U._parsed(records)
    kept = body.where(F.col("n_fields") <= F.col("expected_fields")).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_records"))
    csv = headers.select("file_name", F.col("expected_fields").alias("n_columns")).join(kept, "file_name", "left").withColumn("damage", F.lit(None).cast("string"))
    header, record = F.col("record_no") == 0, F.col("record_no") > 0
    sheet = sheets.groupBy("file_name").agg(
        F.count_distinct(F.when(header, F.col("column_no"))).alias("n_columns"), F.count_distinct(F.when(record, F.col("record_no"))).alias("n_records"),
        F.max(F.when(F.col("record_no") < 0, F.col("value"))).alias("damage"))
    sizes = lines.groupBy("file_name").agg(F.sum(F.coalesce(F.octet_length("line"), F.lit(0)) + 1).alias("size_bytes"))
    book_sizes = books.groupBy("file_name").agg(F.max(F.coalesce(F.octet_length("content"), F.lit(0))).alias("size_bytes"))

    def checked(source: str, sizes: DataFrame, shapes: DataFrame, reader: str, wrong: str) -> DataFrame:
        found = sizes.join(U.load_table(sizes), "file_name").join(shapes, "file_name", "left")
        damage = F.when(F.col("reader") != reader, wrong).otherwise(F.col("damage"))
        status = F.when(F.col("reader").isNull(), "unsupported").when(damage.isNotNull(), "unreadable").otherwise("ok")
        shape = lambda c, t: F.when(status == "ok", F.coalesce(c, F.lit(0))).cast(t).alias(c)
        return found.select(F.lit(source).alias("source"), "file_name", "reader", status.alias("status"), F.col("size_bytes").cast("long").alias("size_bytes"),
                            readable_bytes(F.col("size_bytes")).alias("readable"), shape("n_columns", "int"), shape("n_records", "long"), F.coalesce("error", damage).alias("error"))

    return checked("upload_lines", sizes, csv, "csv", "A workbook can't be read from lines of text").unionByName(
        checked("workbooks", book_sizes, sheet, "excel", "Not a workbook"))

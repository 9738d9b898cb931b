"""The report over all uploaded files at once, against the report over a single table."""

import math
import random

import pytest
from fixtures import workbook
from pyspark.sql import functions as F

from tablelens.jobs import reports
from tablelens.operators import filewise
from tablelens.plans.report import CURRENT, Dataset, run_report
from tablelens.sources import uploads as U

SECTIONS = ["column_summary", "numeric_stats", "iqr_outliers", "normality_test", "histogram", "value_counts", "correlation_matrix", "pair_trends",
            "time_trend", "stacked_means", "bubble_points", "sankey_nodes", "sankey_links", "facet_histogram", "facet_trends", "missing_matrix", "insights"]


def made_up_files():
    """Lines of uploads made up for the test."""
    rng = random.Random(3)
    shop = ["sold at,kind,a.b,size,price,store"]
    for i in range(130):
        day = f"2025-01-{1 + i % 28:02d} 0{i % 10}:00:00"
        size = rng.randint(1, 9)
        shop.append(f"{day},{rng.choice('xyz')},{size * 2 + rng.random():.3f},{size if i % 7 else 'NA'},{math.exp(rng.random() * 5):.2f},{rng.choice(['n', 's'])}")
    files = {
        "u/shop.csv": shop,
        "u/twins.CSV": ["n,when,z,n", "1,2025-03-30 02:30:00,0.0,5", "1,2025-03-30 03:30:00,0.0,5", "1,2025-03-30 03:30:00,-0.0,5", "1,2025-03-30 03:30:00,0.0,5,6"],
        "u/empty.csv": ["a,b"], "u/notes.txt": ["hello"],
    }
    return [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("uploads"))
    spark.createDataFrame(made_up_files(), "file_name string, line_no int, line string").write.parquet(f"{folder}/upload_lines.parquet")
    books = [("u/bare.xlsx", workbook([["code", "amount"]])), ("u/book.xlsx", workbook([["code", "amount"], ["k", 1.5], ["k", 1.5], [None, 4]])), ("u/old.xls", b"\xd0\xcf\x11\xe0")]
    spark.createDataFrame(books, "file_name string, content binary").write.parquet(f"{folder}/workbooks.parquet")
    reports.upload_report(spark, folder, f"{folder}/out")
    return folder


def rows(df, columns):
    tidy = lambda v: round(v, 6) if isinstance(v, float) else v
    return sorted(repr([tidy(v) for v in r]) for r in df.select(*[F.col(f"`{c}`") for c in columns]).collect())


def test_each_file_gets_what_a_report_of_its_own_would_say(spark, report):
    lines = spark.read.parquet(f"{report}/upload_lines.parquet").where("file_name = 'u/shop.csv'")
    columns = [("sold at", "timestamp"), ("kind", "string"), ("a.b", "double"), ("size", "bigint"), ("price", "double"), ("store", "string")]
    table = U.typed_table(lines, [(c, c.replace(".", "_"), k) for c, k in columns]).drop("file_name", "n_unreadable")
    run_report(Dataset(table, "record_no", ["record_no"], [], ("record_no",)), f"{report}/one", CURRENT, SECTIONS)
    for name in SECTIONS:
        one, every = spark.read.parquet(f"{report}/one/{name}"), spark.read.parquet(f"{report}/out/{name}").where("file_name = 'u/shop.csv'")
        # the number of the record is a column of the one table only; names are compared where both write them alike
        common = [c for c in one.columns if c in every.columns and c not in ("rank", "advice", "subject", "column_name", "col_a", "col_b", "data_type")]
        if name == "column_summary":
            one = one.where("column_name <> 'record_no'")
        if name == "insights":
            one, every = (df.where("rule_no <> 2") for df in (one, every))
        assert rows(one, common) == rows(every, common) != [], name


def test_findings_of_odd_files(spark, report):
    found = spark.read.parquet(f"{report}/out/insights")
    by_file = {f: {r.rule_no: (r.subject, r.metric, r.level) for r in found.where(F.col("file_name") == f).collect()} for f in ("u/empty.csv", "u/bare.xlsx", "u/twins.CSV", "u/book.xlsx")}
    assert by_file["u/empty.csv"] == by_file["u/bare.xlsx"] == {2: (None, 0.0, "green"), 10: (None, 0.0, None)}
    # the record with too many fields is left out; 0.0 equals -0.0, and an hour that some zones skip is a time like any other
    assert by_file["u/twins.CSV"] == {1: (None, 1.0, None), 2: (None, 0.0, "green"), 10: (None, 3.0, None)}
    assert by_file["u/book.xlsx"] == {
        1: (None, 1.0, None), 2: (None, 16.67, "amber"), 4: ("amount", 1.0, None), 8: ("amount", 1.0, None), 9: (None, 1.0, None), 10: (None, 3.0, None)}
    assert {r.file_name for r in spark.read.parquet(f"{report}/out/unreadable").collect()} == {"u/notes.txt", "u/old.xls"}


def test_typed_cells_compare_outside_utc(spark, report):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        lines = spark.read.parquet(f"{report}/upload_lines.parquet").where("file_name = 'u/twins.CSV'")
        assert [r.duplicate_rows for r in U.csv_upload_profile(lines).collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sections_made_from_others_do_not_read_the_records_again(spark, report):
    shared = {"quartiles", "top_values", "flows", "values"}
    written = lambda name: spark.read.parquet(f"{report}/out/{'_inputs/' if name in shared else ''}{name}")
    later = filewise.later_sections(spark.read.parquet(f"{report}/out/_inputs/columns"), written, CURRENT)
    assert {"sankey_links", "scatter_matrix_diagonal", "pair_trends"} <= set(later)
    for name in set(later) - {"normality_test", "sankey_links"}:  # these two run a first step when they are built
        assert not [f for f in later[name]().inputFiles() if "/records/" in f], name

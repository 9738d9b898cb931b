"""Small hand-built tables with known answers."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import DataFrame, SparkSession

MIXED_ROWS = [
    (0, 1.0, 2.0, 10.0, 5.0, "a", "u"),
    (1, 2.0, 4.0, 9.0, 5.0, "a", "u"),
    (2, 3.0, None, 8.0, 5.0, "a", "v"),
    (3, 4.0, 8.0, 7.0, 5.0, "a", "v"),
    (4, 5.0, 10.0, 6.0, 5.0, "b", "u"),
    (5, 6.0, None, 5.0, 5.0, "b", "u"),
    (6, 7.0, 14.0, 4.0, 5.0, "b", "v"),
    (7, 8.0, 16.0, 3.0, 5.0, "c", "v"),
    (8, 9.0, 18.0, 2.0, 5.0, None, "u"),
    (9, 100.0, 20.0, 1.0, 5.0, None, "v"),
]
MIXED_SCHEMA = "id long, x double, y double, z double, k double, g string, h string"

# The example of Shapiro and Wilk (1965), where W is about 0.79.
WEIGHTS = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]


def mixed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(MIXED_ROWS, MIXED_SCHEMA)


def weights(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(WEIGHTS)], "id long, x double")


def rows_by(df: DataFrame, key: str) -> dict:
    return {r[key]: r for r in df.collect()}


def workbook(rows: list[list]) -> bytes:
    """An XLSX file whose first sheet holds ``rows``: texts inline, numbers as numbers, None as no cell."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    links = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def cell(r: int, c: int, v) -> str:
        ref = f"{chr(65 + c)}{r}"
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>' if isinstance(v, str) else f'<c r="{ref}"><v>{v}</v></c>'

    data = "".join(f'<row r="{r}">' + "".join(cell(r, c, v) for c, v in enumerate(row) if v is not None) + "</row>" for r, row in enumerate(rows, 1))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{links}"><sheets><sheet name="Data" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{data}</sheetData></worksheet>')
    return buffer.getvalue()

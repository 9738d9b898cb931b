import csv
import io
import zipfile

from tablelens.sources import uploads as U

# Made-up upload lines for the test: a BOM header, CRLF endings, quoted commas,
# doubled quotes, a quoted line break, a blank line, a short and a long record.
LINES = {
    "up/a.csv": ["﻿id,name,score,ok,when\r", "1,\"Smith, J\",3.5,True,2025-01-02\r", "2,\"say \"\"hi\"\"\",NA,false,2025-01-03 10:00:00\r",
                 "", "3,\"two", "lines\",  7 ,TRUE,\r", "4,x\r", "5,a,1,True,2025-02-02,extra\r", "2,\"say \"\"hi\"\"\",NA,false,2025-01-03 10:00:00\r"],
    "up/B.CSV": ["k,v", "a,1", "b,2"],
    "up/empty.csv": ["h1,h2"],
    "up/notes.txt": ["anything"],
}


def _lines(spark):
    rows = [(f, i + 1, line) for f, ls in LINES.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _brute(files):
    cells, bad = [], []
    for f, ls in files.items():
        if not f.lower().endswith(".csv"):
            continue
        texts = [t[:-1] if t.endswith("\r") else t for t in ls]
        texts[0] = texts[0].lstrip("﻿")
        recs = [r for r in csv.reader(io.StringIO("\n".join(texts))) if r]
        header = recs[0]
        for i, r in enumerate(recs[1:], start=1):
            if len(r) > len(header):
                bad.append((f, i))
                continue
            for j, name in enumerate(header):
                v = r[j] if j < len(r) else None
                cells.append((f, i, j + 1, name, None if v in U.NA_TOKENS else v))
    return sorted(cells, key=str), sorted(bad)


def test_cells_match_python_csv(spark):
    got = U.read_csv_cells(_lines(spark)).collect()
    want_cells, want_bad = _brute(LINES)
    assert sorted((tuple(r) for r in got), key=str) == want_cells
    bad = U.csv_bad_records(_lines(spark)).collect()
    assert sorted((r["file_name"], r["record_no"]) for r in bad) == want_bad
    assert bad[0]["raw"] == "5,a,1,True,2025-02-02,extra" and bad[0]["first_line_no"] == 8


def test_types_and_profile(spark):
    types = {(r["file_name"], r["column_name"]): r["kind"] for r in U.csv_column_types(_lines(spark)).collect()}
    assert types[("up/a.csv", "id")] == "bigint" and types[("up/a.csv", "score")] == "double"
    assert types[("up/a.csv", "ok")] == "boolean" and types[("up/a.csv", "when")] == "timestamp"
    assert types[("up/a.csv", "name")] == "string" and types[("up/empty.csv", "h1")] == "double"
    prof = {r["file_name"]: r for r in U.csv_upload_profile(_lines(spark)).collect()}
    assert set(prof) == {"up/a.csv", "up/B.CSV", "up/empty.csv"}
    a = prof["up/a.csv"]
    assert (a["n_rows"], a["n_columns"], a["n_bad"], a["duplicate_rows"]) == (5, 5, 1, 1)
    assert prof["up/empty.csv"]["n_rows"] == 0 and prof["up/empty.csv"]["missing_pct"] == 0.0


def test_reader_choice(spark):
    files = _lines(spark).select("file_name")
    got = {r["file_name"]: (r["extension"], r["reader"], r["error"]) for r in U.load_table(files).collect()}
    assert got["up/B.CSV"] == (".csv", "csv", None)
    assert got["up/notes.txt"] == (".txt", None, "Unsupported format: .txt")


def _book() -> bytes:
    """A small XLSX package written by hand for the test."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet1 = (f'<worksheet {ns}><sheetData>'
              '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>when</t></is></c><c r="C1" t="s"><v>1</v></c></row>'
              '<row r="2"><c r="A2"><v>1.5</v></c><c r="B2" s="1"><v>45292.5</v></c><c r="C2" t="b"><v>1</v></c></row>'
              '<row r="4"><c r="A4" t="s"><v>2</v></c></row>'
              '</sheetData></worksheet>')
    sheet2 = f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row></sheetData></worksheet>'
    shared = f'<sst {ns}><si><t>amount</t></si><si><t>flag</t></si><si><t>12</t></si></sst>'
    styles = f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>'
    wb = f'<workbook {ns} {rns}><sheets><sheet name="Data" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>'
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/styles.xml", styles)
    return buf.getvalue()

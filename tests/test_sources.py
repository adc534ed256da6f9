"""Round trips through landing files and stored tables."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from estatelake.operators.columns import DuplicateColumnError
from estatelake.sources.csv import read_csv, read_csv_sanitized
from estatelake.sources.landing import list_landing_files
from estatelake.sources.schemas import PROPERTY_SALES_SCHEMA
from estatelake.sources.tables import Lakehouse, SchemaMismatchError, publish, read_table
from estatelake.sources.workbook import read_workbooks, sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _xlsx(rows, shared=False) -> bytes:
    """A tiny workbook built here: first sheet ``rows``, a second decoy sheet."""
    strings = []

    def cell(ref, v):
        if v is None:
            return ""
        if shared:
            strings.append(v)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'

    def sheet(data):
        body = "".join(f'<row r="{i}">' + "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(r))
                       + "</row>" for i, r in enumerate(data, start=1))
        return f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>'

    first = sheet(rows)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="http://schemas.openxmlformats.org/'
                                      'officeDocument/2006/relationships"><sheets>'
                                      '<sheet name="A" sheetId="1" r:id="rId7"/><sheet name="B" sheetId="2" '
                                      'r:id="rId8"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId8" Target="worksheets/other.xml"/>'
                   '<Relationship Id="rId7" Target="/xl/worksheets/data.xml"/></Relationships>')
        z.writestr("xl/worksheets/data.xml", first)
        z.writestr("xl/worksheets/other.xml", sheet([["ignored"], ["x"]]))
        if shared:
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(
                f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
    return buf.getvalue()


ROWS = [["location", "New York", "New York", "New York"],
        ["units", "°C", "°C", "°C"],
        ["2017-01-02T00:00:00", "5.5", None, ""],
        [None, None, None, None],
        ["2017-01-03T00:00:00", " 7 ", "−2", "n/a"]]


@pytest.mark.parametrize("shared", [False, True])
def test_sheet_rows_decode(shared):
    decoded = list(sheet_rows(_xlsx(ROWS, shared)))
    assert decoded[0] == ROWS[0]
    assert decoded[2] == ["2017-01-02T00:00:00", "5.5", None, ""]
    assert decoded[3] == []


def test_read_workbooks(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/a/b")
    for name in ("a/one.xlsx", "a/b/two.xlsx"):
        with open(f"{scratch_dir}/{name}", "wb") as f:
            f.write(_xlsx(ROWS))
    df = read_workbooks(spark, scratch_dir)
    assert df.columns == ["location", "New_York1", "New_York2", "New_York3"]
    rows = df.collect()
    assert len(rows) == 8
    assert sorted(r["New_York1"] for r in rows if r["location"] == "2017-01-03T00:00:00") == [" 7 ", " 7 "]
    assert sum(1 for r in rows if r["location"] is None and r["New_York1"] is None) == 2


def test_csv_round_trip_keeps_values(spark, scratch_dir):
    # Names made up for the test, with padding, quotes, a line break and Unicode.
    rows = [(1, "  padded  ", 'say "hi"', dt.datetime(2024, 1, 3, 0, 0, 28, 689014)),
            (2, "line\nbreak", "naïve 東京 🙂", None),
            (3, None, "", dt.datetime(2024, 5, 1))]
    schema = "id bigint, a string, b string, t timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    df.write.options(header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
                     ignoreTrailingWhiteSpace="false",
                     timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(f"{scratch_dir}/x")
    back = read_csv(spark, f"{scratch_dir}/x", df.schema)
    got = sorted(tuple(r) for r in back.collect())
    assert got[0] == rows[0] and got[1] == rows[1]
    assert got[2][0] == 3 and got[2][2] in ("", None)


def test_csv_header_sanitising(spark, scratch_dir):
    path = f"{scratch_dir}/sales.csv"
    with open(path, "w") as f:
        f.write(',BOROUGH, SALE PRICE ,SALE DATE\n1,3,"500000",2017-07-19 00:00:00\n')
    df = read_csv_sanitized(spark, path, PROPERTY_SALES_SCHEMA)
    assert df.columns == ["_c0", "BOROUGH", "SALE_PRICE", "SALE_DATE"]
    assert dict(df.dtypes) == {"_c0": "bigint", "BOROUGH": "int", "SALE_PRICE": "string", "SALE_DATE": "string"}
    assert tuple(df.first()) == (1, 3, "500000", "2017-07-19 00:00:00")
    with open(f"{scratch_dir}/dup.csv", "w") as f:
        f.write("A, SALE PRICE,SALE PRICE \n1,2,3\n")
    with pytest.raises(DuplicateColumnError):
        read_csv_sanitized(spark, f"{scratch_dir}/dup.csv", PROPERTY_SALES_SCHEMA)


def test_landing_inventory(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/deep/er")
    for name, body in (("a.csv", "x\n1\n"), ("deep/er/b.xlsx", "zz"), ("empty.csv", "")):
        with open(f"{scratch_dir}/{name}", "w") as f:
            f.write(body)
    rows = list_landing_files(spark, scratch_dir).collect()
    assert sorted(r["path"] for r in rows) == [f"{scratch_dir}/a.csv", f"{scratch_dir}/deep/er/b.xlsx"]
    out = {r["path"].split("/")[-1]: r for r in rows}
    assert set(out) == {"a.csv", "b.xlsx"}
    assert out["a.csv"]["length"] == 4 and out["b.xlsx"]["length"] == 2
    assert isinstance(out["a.csv"]["modification_time"], dt.datetime)


def test_schema_modes(spark, scratch_dir):
    lake = Lakehouse(f"{scratch_dir}/lake")
    first = spark.createDataFrame([(1, "a", 10), (2, "b", None)], "k int, s string, z int")
    second = first.drop("z").withColumn("note", F.lit("v2"))

    publish(first, lake, "staging", "enforced")
    with pytest.raises(SchemaMismatchError):
        publish(second, lake, "staging", "enforced", schema_mode="enforce")
    assert sorted(tuple(r) for r in read_table(spark, "staging", "enforced").collect()) == [
        (1, "a", 10), (2, "b", None)]
    publish(first.drop("z"), lake, "staging", "enforced", schema_mode="enforce")
    assert read_table(spark, "staging", "enforced").columns == ["k", "s", "z"]
    assert read_table(spark, "staging", "enforced").filter("z IS NOT NULL").count() == 0

    publish(first, lake, "staging", "merged")
    for _ in range(2):
        merged = publish(second, lake, "staging", "merged", schema_mode="merge")
    assert merged.columns == ["k", "s", "z", "note"]
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a", None, "v2"), (2, "b", None, "v2")]

    publish(first, lake, "staging", "replaced")
    replaced = publish(second, lake, "staging", "replaced", schema_mode="replace")
    assert replaced.columns == ["k", "s", "note"]
    assert read_table(spark, "staging", "replaced").count() == 2


def test_ingest_twice_keeps_rows_and_schema(spark, scratch_dir):
    from estatelake.jobs.ingest import ingest_property_sales
    path = f"{scratch_dir}/sales"
    os.makedirs(path)
    with open(f"{path}/a.csv", "w") as f:
        f.write(',BOROUGH, SALE PRICE ,SALE DATE\n1,3,500000,2017-07-19 00:00:00\n2,1, -  ,\n')
    lake = Lakehouse(f"{scratch_dir}/lake")
    spark.sql("DROP TABLE IF EXISTS bronze.property_sales")
    try:
        first = sorted(tuple(r) for r in ingest_property_sales(spark, path, lake).collect())
        again = ingest_property_sales(spark, path, lake)
        assert again.columns == ["_c0", "BOROUGH", "SALE_PRICE", "SALE_DATE"]
        assert sorted(tuple(r) for r in again.collect()) == first == [
            (1, 3, "500000", "2017-07-19 00:00:00"), (2, 1, " -  ", None)]
    finally:
        # The catalog is shared by the whole test session; merge mode would
        # otherwise keep this narrow schema's column order for later ingests.
        spark.sql("DROP TABLE IF EXISTS bronze.property_sales")


def test_csv_repeated_header_is_refused(spark, scratch_dir):
    path = f"{scratch_dir}/repeat.csv"
    with open(path, "w") as f:
        f.write(",SALE PRICE,SALE PRICE\n1,10,20\n")
    with pytest.raises(DuplicateColumnError):
        read_csv_sanitized(spark, path, PROPERTY_SALES_SCHEMA)


@pytest.mark.parametrize("second", [",ADDRESS,SALE PRICE\n2,5 Oak St,20\n", ",SALE PRICE,ADDRESS\nx,20,5 Oak St\n"],
                         ids=["reordered columns", "value of another type"])
def test_csv_files_that_do_not_fit_stop_the_read(spark, scratch_dir, second):
    for name, body in (("a", ",SALE PRICE,ADDRESS\n1,10,4 Elm St\n"), ("b", second)):
        with open(f"{scratch_dir}/{name}.csv", "w") as f:  # invented sales
            f.write(body)
    assert read_csv_sanitized(spark, f"{scratch_dir}/a.csv", PROPERTY_SALES_SCHEMA).first()["SALE_PRICE"] == "10"
    with pytest.raises(Exception, match="header|MALFORMED"):
        read_csv_sanitized(spark, scratch_dir, PROPERTY_SALES_SCHEMA).collect()

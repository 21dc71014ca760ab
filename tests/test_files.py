"""Exported files: CSV records, workbooks and the CSV round trip."""

from __future__ import annotations

import io
import os
import zipfile
from collections import Counter

import pytest
from starforge.spec import TRANSACTION_COLUMNS


def _workbook() -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    files = {
        "xl/workbook.xml": f'<workbook {ns} {rel}><sheets><sheet name="notes" sheetId="1" r:id="rId1"/>'
                           f'<sheet name="transaction" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels":
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst {ns}><si><t> Transaction_ID</t></si><si><t>brand</t></si>'
                                f'<si><r><t>Brindle </t></r><r><t>&amp; Co</t></r></si></sst>',
        "xl/styles.xml": f'<styleSheet {ns}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
                         f'<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>x</t>'
                                    f'</is></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": (
            f'<worksheet {ns}><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
            '<c r="C1" t="inlineStr"><is><t>transaction_date</t></is></c>'
            '<c r="D1" t="inlineStr"><is><t>online_order</t></is></c>'
            '<c r="E1" t="inlineStr"><is><t>list_price</t></is></c></row>'
            '<row r="2"><c r="A2"><v>62000001</v></c><c r="B2" t="s"><v>2</v></c><c r="C2" s="1"><v>42923</v></c>'
            '<c r="D2" t="b"><v>1</v></c><c r="E2"><v>740.10</v></c></row>'
            '<row r="3"/>'
            '<row r="5"><c r="C5" s="2"><v>43022.5</v></c><c r="D5" t="b"><v>0</v></c><c r="E5"><v>1E3</v></c></row>'
            '</sheetData></worksheet>'),
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_export_round_trip_gives_back_the_sheet(spark, small_dir):
    from starforge.jobs.ingest import export_sheet_csv
    back = export_sheet_csv(spark, small_dir)
    raw = spark.read.parquet(os.path.join(small_dir, "raw_transaction.parquet")).select(*TRANSACTION_COLUMNS)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in raw.collect())


def test_source_file_staging_counts(spark, small_dir):
    from starforge.jobs.ingest import ingest_exports, quarantine_malformed_records
    report = {(r.file_id, r.sheet): (r.rows_staged, r.rows_rejected) for r in ingest_exports(spark, small_dir).collect()}
    rejected = quarantine_malformed_records(spark, small_dir).collect()
    assert sum(v[1] for v in report.values()) == len(rejected)
    files = spark.read.parquet(os.path.join(small_dir, "source_files.parquet"))
    assert {k[0] for k in report} == {r.file_id for r in files.select("file_id").collect()}
    assert all(r.field_count != r.expected_count or r.record.startswith('"') for r in rejected)


def test_column_names_normalise_and_collisions_fail(spark):
    from starforge.sources.tables import normalize_column_names
    df = spark.createDataFrame([(1, 2)], "` DOB ` int, `Customer_ID` int")
    assert normalize_column_names(df).columns == ["dob", "customer_id"]
    with pytest.raises(ValueError):
        normalize_column_names(spark.createDataFrame([(1, 2)], "A int, `a ` int"))


def test_table_sinks_create_insert_and_replace(spark, tmp_path):
    from starforge.sources.tables import create_table, insert_select, insert_values, replace_table, scan_table
    from starforge.spec import PRODUCT_DIM_SCHEMA
    path = str(tmp_path / "t_product")
    assert create_table(spark, path, PRODUCT_DIM_SCHEMA).count() == 0
    insert_values(spark, path, PRODUCT_DIM_SCHEMA, ["product_id", "product_id_old"], [(1, 5034)])
    insert_select(spark.createDataFrame([("7", "x")], "a string, b string"), path, PRODUCT_DIM_SCHEMA,
                  ["product_id", "brand"])
    rows = sorted(tuple(r) for r in scan_table(spark, path).collect())
    assert rows == [(1, "5034", None, None, None, None), (7, None, "x", None, None, None)]
    replace_table(scan_table(spark, path).where("product_id = 1"), str(tmp_path / "copy"))
    assert scan_table(spark, str(tmp_path / "copy")).count() == 1

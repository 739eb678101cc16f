"""Workbook codec and Spark source/sink: exact round trips."""

import datetime as dt
import io
import os
import zipfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
import pytest
from pyspark.sql import functions as F

from shelfspark.operators.ingest import distinct_upload_rows
from shelfspark.sources import workbooks as W
from shelfspark.sources.tables import  read_table

CELL = st.one_of(st.none(), st.text(alphabet="abcçãÉ 0-/ \t\n\r&<>\"'", max_size=8))


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(CELL, max_size=6), min_size=1, max_size=8))
def test_codec_round_trip(rows):
    data = W.encode_workbook("Folha 1", ((i + 1, r) for i, r in enumerate(rows)))
    back = dict(W.decode_first_sheet(io.BytesIO(data)))
    for i, r in enumerate(rows):
        cells = back.get(i + 1, [])
        want = [v for v in r]
        while want and want[-1] is None:
            want.pop()
        assert cells == want
    assert W.sheet_name_of(io.BytesIO(data)) == "Folha 1"


def test_read_workbooks_round_trips_upload_rows(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    files = read_table(spark, d, "upload_files", ["source_file", "sheet_name", "headers"])
    rows = distinct_upload_rows(read_table(spark, d, "upload_rows"))
    staged = files.join(rows, "source_file", "left").select(
        F.col("source_file").alias("file"), "sheet_name", "row_no", "headers", "cells")
    manifest = W.write_sheet_rows(staged, scratch).collect()
    assert len(manifest) == files.count()
    back = {(r.source_file, r.row_no): r for r in W.read_workbooks(spark, scratch).collect()}

    def trimmed(v):
        v = list(v or [])
        while v and v[-1] is None:
            v.pop()
        return v

    want = rows.collect()
    assert len(back) == len(want)
    heads = {r.source_file: r.headers for r in files.collect()}
    for r in want:
        got = back[(r.source_file, r.row_no)]
        assert got.cells == trimmed(r.cells)
        assert got.headers == trimmed(heads[r.source_file])


def test_read_workbook_headers(spark, scratch):
    # A made-up workbook with an accented, padded header row.
    data = W.encode_workbook("Planilha1", iter([(1, [" Código de Referência", None, "Divisão"]), (2, ["A", None, "DIJUD"])]))
    with open(os.path.join(scratch, "one.xlsx"), "wb") as f:
        f.write(data)
    rows = W.read_workbook_headers(spark, scratch).collect()
    assert [(r.source_file, r.sheet_name, r.headers) for r in rows] == [
        ("one.xlsx", "Planilha1", [" Código de Referência", None, "Divisão"])]


def test_cells_formatted_as_dates_arrive_as_iso_text():
    data = W.encode_workbook("Folha", iter([(1, ["data"])]))
    sheet = (
        f'<worksheet xmlns="{W._NS["m"]}"><sheetData><row r="1"><c r="A1" s="1"><v>45473</v></c><c r="B1" s="2"><v>45473.5</v></c>'
        '<c r="C1" s="0"><v>45473</v></c><c r="D1" s="3"><v>7</v></c></row></sheetData></worksheet>')
    styles = (
        f'<styleSheet xmlns="{W._NS["m"]}"><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy\\ hh:mm"/>'
        '<numFmt numFmtId="171" formatCode="0&quot; dias&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>')
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(data)) as old, zipfile.ZipFile(out, "w") as new:
        for name in {*old.namelist()} - {"xl/styles.xml"}:
            new.writestr(name, sheet if name.endswith("sheet1.xml") else old.read(name))
        new.writestr("xl/styles.xml", styles)
    assert list(W.decode_first_sheet(out)) == [(1, ["2024-06-30", "2024-06-30 12:00:00", "45473", "7"])]


def test_failed_export_leaves_no_files(spark, scratch):
    # Made-up rows; the last one of file b cannot be computed.
    rows = spark.range(2, 4000).select(
        F.when(F.col("id") % 2 == 0, "a.xlsx").otherwise("b.xlsx").alias("file"), F.lit("Folha").alias("sheet_name"), F.col("id").alias("row_no"),
        F.array(F.lit("x")).alias("headers"), F.array(F.col("id").cast("string")).alias("cells"))
    checked = F.when(F.col("cells")[0] == "3999", F.raise_error(F.lit("broken row"))).otherwise(F.col("cells"))
    with pytest.raises(Exception, match="broken row"):
        W.write_sheet_rows(rows.withColumn("cells", checked), f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out") or os.listdir(f"{scratch}/out") == []
    W.write_sheet_rows(rows, f"{scratch}/out")
    assert sorted(os.listdir(f"{scratch}/out")) == ["a.xlsx", "b.xlsx"]


def test_sheets_are_written_many_rows_at_a_time():
    class Counted(io.BytesIO):
        writes = 0

        def write(self, data):
            self.writes += 1
            return super().write(data)

    book = W.SheetWriter(io.BytesIO(), "x")
    book.sheet.close()
    book.sheet = Counted()
    for i in range(1000):
        book.row(i + 1, ["a<b", None, str(i)])
    assert 0 < book.sheet.writes <= 20


def test_sheets_of_other_programs_and_broken_ones():
    """A made-up sheet with prefixed tags, rich text, a formula and cells without a place."""
    rows = ('<x:row r="2"><x:c r="B2" t="inlineStr"><x:is><x:r><x:t>a&amp;</x:t></x:r><x:r><x:t>b_x0041_</x:t></x:r></x:is></x:c>'
            '<x:c r="D2"><x:f>1+1</x:f><x:v>2</x:v></x:c><x:c t="b"><x:v>1</x:v></x:c></x:row><x:row r="5"/>')
    name = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    sheet = f'<x:worksheet xmlns:x="{name}"><x:sheetData>{rows}</x:sheetData></x:worksheet>'

    def decode(text):
        out = io.BytesIO()
        with zipfile.ZipFile(io.BytesIO(W.encode_workbook("x", []))) as plain, zipfile.ZipFile(out, "w") as book:
            for part in plain.namelist():
                book.writestr(part, text if part.endswith("sheet1.xml") else plain.read(part))
        return list(W.decode_first_sheet(out))

    assert decode(sheet) == [(2, [None, "a&bA", "TRUE", "2"]), (5, [])]
    with pytest.raises(Exception, match="no element found|unclosed token"):
        decode(sheet[:-30])


def test_each_task_reads_one_workbook(spark, scratch):
    rows = spark.range(60).select(
        F.format_string("f%02d.xlsx", F.col("id") % 12).alias("file"), F.lit("x").alias("sheet_name"), (F.col("id") + 2).alias("row_no"),
        F.array(F.lit("Id")).alias("headers"), F.array(F.col("id").cast("string")).alias("cells"))
    W.write_sheet_rows(rows, scratch)
    # Small enough splits that the list of files comes from several partitions.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        read = W.read_workbooks(spark, scratch).withColumn("task", F.spark_partition_id())
        per_task = read.groupBy("task").agg(F.countDistinct("source_file").alias("files")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.files for r in per_task] == [1] * 12


def test_rows_in_any_valid_notation_are_read():
    # Made up: the first and last rows are as most programs write them, the others are not.
    sheet = (
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        '<row r="1" spans="1:3"><c r="A1" t="inlineStr"><is><t>a &amp;lt; b</t></is></c><c r="B1" s="1"/><c r="C1"><v>7</v></c></row>'
        '<row r="2"><c t="inlineStr" r="A2"><is><t>x</t></is></c><c r="C2"><f>1+1</f><v>2</v></c></row><row r="3"/>'
        '<row r="4"><c r="A4" t="inlineStr"><is><t><![CDATA[<c>]]></t></is></c><c r="B4" t="inlineStr"><is><t>&#233;</t></is></c></row>\n'
        '<row r="5"><!-- <c r="Z5"><v>1</v></c> --><c r="A5" t="b"><v>1</v></c></row>'
        '<row r="6"><c r="A6" t="inlineStr"><is><r><t>in </t></r><r><t>parts</t></r></is></c></row>'
        '<row r="7"><c r="B7" t="inlineStr"><is><t xml:space="preserve"> _x0041_ </t></is></c></row></sheetData></worksheet>')
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(W.encode_workbook("x", []))) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            new.writestr(name, sheet if name.endswith("sheet1.xml") else old.read(name))
    assert list(W.decode_first_sheet(out)) == [
        (1, ["a &lt; b", None, "7"]), (2, ["x", None, "2"]), (3, []), (4, ["<c>", "é"]), (5, ["TRUE"]), (6, ["in parts"]), (7, [None, " A "])]

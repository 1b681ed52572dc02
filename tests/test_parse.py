"""File decoding: delimited text and workbooks, built byte by byte here."""

import io
import tracemalloc
import zipfile

from hypothesis import given, settings
from hypothesis import strategies as st

from callgate.sources.parse import parse_delimited, parse_file, parse_xlsx, sniff_delimiter


def test_sniff_prefers_most_frequent_outside_quotes():
    assert sniff_delimiter('a;b;"c,d,e,f"\n1;2;3') == ";"
    assert sniff_delimiter("a|b|c\n") == "|"
    assert sniff_delimiter("single\n1\n") == ","
    assert sniff_delimiter("a,b;c\n") == ","  # tie goes to the earlier candidate


def test_csv_quotes_bom_crlf_and_nulls():
    raw = '\ufeffid,note\r\n1,"multi\nline, with ""quotes"""\r\n2,\r\n\r\n3,""\r\n'.encode("utf-8")
    out = parse_delimited(raw, None, keep_records=True)
    assert out.header == ["id", "note"]
    assert out.records == [["1", 'multi\nline, with "quotes"'], ["2", None], ["3", None]]
    assert out.ragged == 0 and out.replaced == 0


def test_ragged_file_gives_no_records():
    out = parse_delimited(b"a,b\n1,2\n3\n4,5,6\n", ",", keep_records=True)
    assert out.ragged == 2 and out.records == [] and out.record_count == 3


def test_invalid_utf8_counts_replacements_not_real_fffd():
    raw = "a\n".encode() + b"x\xff\xfey\n" + "\ufffd\n".encode("utf-8")
    out = parse_delimited(raw, ",", keep_records=True)
    assert out.replaced == 2
    assert out.records[0] == ["x\ufffd\ufffdy"]


def test_tsv_line_of_tabs_is_record_of_nulls():
    out = parse_delimited(b"a\tb\tc\n\t\t\n", "\t", keep_records=True)
    assert out.records == [[None, None, None]]


def test_zero_bytes_and_header_only():
    assert parse_file(b"", "csv", True).header is None
    out = parse_file(b"a,b\n", "csv", True)
    assert out.header == ["a", "b"] and out.record_count == 0


def _workbook(date1904=False):
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}>{pr}<sheets><sheet name="Data" sheetId="1" r:id="rId7"/>'
                   f'<sheet name="Other" sheetId="2" r:id="rId8"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId8" Target="worksheets/sheet2.xml"/>'
                   '<Relationship Id="rId7" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>id</t></si><si><r><t>na</t></r><r><t>me</t></r></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><numFmts><numFmt numFmtId="165" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
                   '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="165"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>when</t></is></c><c r="D1" t="inlineStr"><is><t>ok</t></is></c></row>'
                   '<row r="2"><c r="A2"><v>42</v></c><c r="C2" s="1"><v>47484</v></c><c r="D2" t="b"><v>1</v></c></row>'
                   '<row r="3"><c r="A3"><v>0.1</v></c><c r="B3" t="inlineStr"><is><t></t></is></c><c r="C3" s="2"><v>47485.75</v></c></row>'
                   '</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_xlsx_first_sheet_strings_dates_booleans_numbers():
    out = parse_xlsx(_workbook(), keep_records=True)
    assert out.header == ["id", "name", "when", "ok"]
    assert out.records == [["42", None, "2030-01-01", "true"], ["0.1", None, "2030-01-02", None]]


def test_xlsx_1904_dates_and_corrupt_archive():
    out = parse_xlsx(_workbook(date1904=True), keep_records=True)
    assert out.records[0][2] == "2034-01-02"
    broken = _workbook()[:200]
    assert parse_xlsx(broken, keep_records=True).corrupt


_cell = st.text(alphabet=st.sampled_from(list('ab ,;"\t\r\né€1') + [" "]), max_size=6)


@settings(max_examples=200, deadline=None)
@given(
    st.integers(min_value=1, max_value=4).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.lists(_cell, min_size=n, max_size=n), max_size=6))
    ),
    st.sampled_from([",", "\t"]),
)
def test_delimited_round_trip(table, delimiter):
    import csv as _csv

    n, rows = table
    header = [f"c{i}" for i in range(n)]
    buf = io.StringIO()
    writer = _csv.writer(buf, delimiter=delimiter, quoting=_csv.QUOTE_MINIMAL, lineterminator="\r\n")
    writer.writerow(header)
    writer.writerows(rows)
    data = buf.getvalue().encode("utf-8")
    out = parse_delimited(data, None if delimiter == "," else "\t", keep_records=True)
    assert out.header == header
    assert out.ragged == 0
    assert out.records == [[v if v != "" else None for v in r] for r in rows]


def test_lone_carriage_return_stays_inside_a_field():
    out = parse_delimited(b'a,b\r\nx\ry,"p\rq"\n1,2\n', ",", keep_records=True)
    assert out.ragged == 0 and out.records == [["x\ry", "p\rq"], ["1", "2"]]


def _rewritten(part: str, change) -> bytes:
    """The sample workbook with one of its parts changed (None: left out)."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(_workbook())) as old, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():
            data = old.read(name).decode()
            data = change(data) if name == part else data
            if data is not None:
                new.writestr(name, data)
    return out.getvalue()


def test_any_damage_to_a_workbook_makes_it_corrupt():
    sheet, book = "xl/worksheets/sheet1.xml", "xl/workbook.xml"
    damaged = bytearray(_rewritten(sheet, str))
    at = damaged.find(b"sheet1.xml") + 20
    damaged[at : at + 60] = b"\xff" * 60
    cases = [
        bytes(damaged),
        _rewritten(book, lambda x: x[: x.index("<sheets>")] + "</workbook>"),
        _rewritten(book, lambda x: x.replace("rId7", "rId99")),
        _rewritten(sheet, lambda x: x.replace("47484", "1e300")),
    ]
    assert [parse_xlsx(c, keep_records=True).corrupt for c in cases] == [True] * 4


def test_header_is_sheet_row_one_and_phonetic_text_is_left_out():
    sheet = "xl/worksheets/sheet1.xml"
    lower = parse_xlsx(_rewritten(sheet, lambda x: x.replace('<row r="1">', '<row r="4">')), keep_records=True)
    assert lower.header == [] and lower.record_count == 3
    guided = _rewritten("xl/sharedStrings.xml", lambda x: x.replace("<t>id</t>", '<t>id</t><rPh sb="0" eb="1"><t>eye dee</t></rPh>'))
    assert parse_xlsx(guided, keep_records=True).header[:2] == ["id", "name"]


def test_packed_records_equal_lists_and_take_little_memory():
    # Readings made up for the test.
    content = b"meter,reading,unit\n" + b"".join(b"M%06d,%d,\n" % (i, i * 7) for i in range(60_000))
    listed = parse_file(content, "csv", keep_records=True).records
    parse_file(b"a\n1\n", "csv", keep_records=True, packed=True).records.arrays()  # loads what Arrow needs
    tracemalloc.start()
    packed = parse_file(content, "csv", keep_records=True, packed=True).records.arrays()
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [record for part in packed for record in part.to_pylist()] == listed
    assert peak < 8 * len(content)  # lists take 15 times the content


def test_packed_records_of_a_ragged_file_are_none():
    assert parse_file(b"a,b\n1,2\n3\n", "csv", keep_records=True, packed=True).records.arrays() == []

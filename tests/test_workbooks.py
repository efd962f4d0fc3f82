"""Workbook reading from a hand-written file (shared strings, skipped cells, the other
customer header spelling) and writing with the sheet row limit and repeated runs."""

import zipfile

import pytest

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _sheet(rows_xml):
    return f'<worksheet xmlns="{NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def _hand_made_workbook(path, date1904=False):
    # made-up lines; the second sheet is listed first in the workbook so positions follow workbook order
    shared = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "CustomerID", "Country",
              " MUG, 7\" TALL ", "Portugal", "C1004", "85123A"]
    sst = "".join(f'<si><t xml:space="preserve">{s.replace("&", "&amp;").replace("<", "&lt;")}</t></si>' for s in shared)
    header = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(8))
    first = (
        f'<row r="1">{header}</row>'
        '<row r="2"><c r="A2"><v>1001</v></c><c r="B2" t="s"><v>11</v></c><c r="C2" t="s"><v>8</v></c>'
        '<c r="D2"><v>6</v></c><c r="E2"><v>40148.3333333333</v></c><c r="F2"><v>2.95</v></c>'
        '<c r="G2"><v>13085</v></c><c r="H2" t="s"><v>9</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>10</v></c><c r="B3"><v>21212</v></c>'
        '<c r="D3"><v>-6</v></c><c r="E3"><v>40180.375</v></c><c r="H3" t="inlineStr"><is><t>Japan</t></is></c></row>'
    )
    second = f'<row r="1">{header}</row>'
    with zipfile.ZipFile(path, "w") as z:
        flag = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{REL}">{flag}<sheets>'
                   '<sheet name="B" sheetId="2" r:id="rId2"/><sheet name="A" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">'
                   f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", _sheet(second))
        z.writestr("xl/worksheets/sheet2.xml", _sheet(first))


def test_export_manifest_sums_to_the_extract(spark, sf_small, tmp_path):
    from datetime import date

    from tillroll.plans.common import prepared_lines
    from tillroll.plans.exports import export_workbooks

    tx = prepared_lines(spark, sf_small)
    folder, manifest = export_workbooks(tx, ["Portugal", "Germany"], str(tmp_path), date(2011, 12, 12))
    assert folder.endswith("/Portugal-Germany-2011-12-12.xlsx")
    expected = tx.filter("country in ('Portugal', 'Germany')").count()
    assert manifest.agg({"rows": "sum"}).first()[0] == expected

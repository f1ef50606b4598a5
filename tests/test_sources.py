"""File readers and writers on small hand-built files."""

import io
import json
import os
import struct
import tempfile
import zipfile

import pytest
from wardlink.plans import boundaries as B
from wardlink.sources import geojson, workbook
from wardlink.sources.publish import publish, read_csv, write_csv


def scratch():
    return tempfile.mkdtemp(prefix="run-")


def box(x0, y0, x1, y1, clockwise=False):
    pts = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return pts[::-1] if clockwise else pts


def test_read_hand_written_geojson(spark):
    folder = scratch()
    # Made-up features: a Polygon with a hole, a MultiPolygon, a null geometry and odd properties.
    features = [
        {"type": "Feature", "properties": {"gid_3": "A", "name_3": "Phường Một", "extra": 1},
         "geometry": {"type": "Polygon", "coordinates": [[list(p) for p in box(0, 0, 4, 3)], [list(p) for p in box(1, 1, 2, 2)]]}},
        {"type": "Feature", "properties": {"gid_3": "B", "name_3": None},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[list(p) for p in box(0, 0, 1, 1)]], [[list(p) for p in box(5, 5, 6, 7)]]]}},
        {"type": "Feature", "properties": {"gid_3": "C"}, "geometry": None},
    ]
    with open(os.path.join(folder, "one.geojson"), "w", encoding="utf-8") as f:
        json.dump({"type": "FeatureCollection", "features": features[:2]}, f, ensure_ascii=False, indent=2)
    with open(os.path.join(folder, "two.geojson"), "w", encoding="utf-8") as f:
        json.dump({"type": "FeatureCollection", "features": features[2:]}, f)
    rows = {r["gid_3"]: r.asDict(recursive=True) for r in geojson.read_geojson(spark, folder, ["gid_3", "name_3"]).collect()}
    assert rows["A"]["name_3"] == "Phường Một"
    assert len(rows["A"]["geometry"]["polygons"]) == 1 and len(rows["A"]["geometry"]["polygons"][0]) == 2
    assert rows["A"]["geometry"]["srid"] == 4326
    assert len(rows["B"]["geometry"]["polygons"]) == 2 and rows["B"]["name_3"] is None
    assert rows["C"]["geometry"] is None and rows["C"]["name_3"] is None


def test_geojson_write_read_round_trip(spark, sf001):
    folder = scratch() + "/out"
    wards = B.clean_base_wards(spark, sf001)
    geojson.write_geojson(wards, folder)
    cols = ["dist_id", "ward_id", "ward", "ward_title", "ward_en", "ward_title_en"]
    for one_per_line in (False, True):
        back = geojson.read_geojson(spark, folder, cols, one_feature_per_line=one_per_line)
        got = sorted((tuple(r[c] for c in cols), json.dumps(r["geometry"].asDict(recursive=True), sort_keys=True)) for r in back.collect())
        exp = sorted((tuple(r[c] for c in cols), json.dumps(r["geometry"].asDict(recursive=True), sort_keys=True)) for r in wards.collect())
        assert got == exp
    # Every written file is one valid FeatureCollection.
    for name in os.listdir(folder):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                assert json.load(f)["type"] == "FeatureCollection"


def _xlsx(rows_by_sheet):
    """A minimal workbook: shared strings for text, inline strings in column C, numbers as values."""
    shared = []

    def sst(t):
        if t not in shared:
            shared.append(t)
        return shared.index(t)

    sheets = {}
    for n, (name, rows) in enumerate(rows_by_sheet.items(), start=1):
        xml = ['<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
        for r, values in rows:
            cells = []
            for i, v in enumerate(values):
                ref = (chr(64 + i // 26) if i >= 26 else "") + chr(65 + i % 26) + str(r)
                if v is None:
                    continue
                if isinstance(v, str) and i == 2:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><r><t>{v[:2]}</t></r><r><t>{v[2:]}</t></r></is></c>')
                elif isinstance(v, str):
                    cells.append(f'<c r="{ref}" t="s"><v>{sst(v)}</v></c>')
                else:
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            xml.append(f'<row r="{r}">{"".join(cells)}</row>')
        xml.append("</sheetData></worksheet>")
        sheets[(n, name)] = "".join(xml)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                    + "".join(f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>' for n, name in sheets) + "</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{n}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{n}.xml"/>' for n, _ in sheets)
        rels += '<Relationship Id="rIdS" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" Target="sharedStrings.xml"/>'
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for (n, _), xml in sheets.items():
            zf.writestr(f"xl/worksheets/sheet{n}.xml", xml)
        zf.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">' + "".join(f"<si><t>{t}</t></si>" for t in shared) + "</sst>")
    return buf.getvalue()


def test_read_hand_built_workbooks(spark):
    folder = scratch()
    os.makedirs(os.path.join(folder, "sub"))
    header = ["province", "district", "ward", "total", "urban", "rural"]
    # Made-up census rows: title rows, header, a skipped empty row (row 6) and blank cells.
    sheet = [(1, ["Title"]), (2, ["Subtitle"]), (3, header), (4, ["Tổng số", None, None, 30, 20, 10]),
             (5, [None, "Quận 1", "Phường 04", 10, None, 10]), (7, [None, None, "Xã An", 20.0, 20, 0])]
    with open(os.path.join(folder, "sub", "a.xlsx"), "wb") as f:
        f.write(_xlsx({"Sheet1": sheet, "Other": sheet[:4]}))
    rows = workbook.read_workbooks(spark, folder, workbook.POPULATION_FIELDS, every_sheet=True).collect()
    other = ("sub/a.xlsx", "Other", 0, "Tổng số", None, None, 30, 20, 10)
    assert sorted(tuple(r) for r in workbook.read_population_workbooks(spark, folder).collect()) == sorted(tuple(r) for r in rows if tuple(r) != other)
    got = sorted(tuple(r) for r in rows)
    assert got == sorted([
        other,
        ("sub/a.xlsx", "Sheet1", 0, "Tổng số", None, None, 30, 20, 10),
        ("sub/a.xlsx", "Sheet1", 1, None, "Quận 1", "Phường 04", 10, None, 10),
        ("sub/a.xlsx", "Sheet1", 3, None, None, "Xã An", 20, 20, 0),
    ])


def _shapefile_set(folder, stem, records):
    """Write a made-up polygon shapefile set: (attributes, list of rings or None) per record."""
    shp, shx, offset = b"", b"", 50
    for attrs, rings in records:
        if rings is None:
            body = struct.pack("<i", 0)
        else:
            pts = [p for ring in rings for p in ring]
            parts, k = [], 0
            for ring in rings:
                parts.append(k)
                k += len(ring)
            xs, ys = [p[0] for p in pts], [p[1] for p in pts]
            body = struct.pack("<i4dii", 5, min(xs), min(ys), max(xs), max(ys), len(parts), len(pts))
            body += struct.pack(f"<{len(parts)}i", *parts) + struct.pack(f"<{2 * len(pts)}d", *[c for p in pts for c in p])
        shp += struct.pack(">2i", len(shx) // 8 + 1, len(body) // 2) + body
        shx += struct.pack(">2i", offset, len(body) // 2)
        offset += 4 + len(body) // 2
    head = lambda words: struct.pack(">7i", 9994, 0, 0, 0, 0, 0, words) + struct.pack("<2i8d", 1000, 5, *([0.0] * 8))
    with open(os.path.join(folder, stem + ".shp"), "wb") as f:
        f.write(head(50 + len(shp) // 2) + shp)
    with open(os.path.join(folder, stem + ".shx"), "wb") as f:
        f.write(head(50 + len(shx) // 2) + shx)
    fields = [("COM_NAME", "C", 12), ("POP_2019", "N", 12)]
    dbf = struct.pack("<BBBBIHH20x", 3, 124, 1, 1, len(records), 32 + 32 * len(fields) + 1, 1 + sum(w for _, _, w in fields))
    for name, t, w in fields:
        dbf += name.encode().ljust(11, b"\x00") + t.encode() + b"\x00" * 4 + bytes([w, 0]) + b"\x00" * 14
    dbf += b"\x0d"
    for attrs, _ in records:
        dbf += b" " + (attrs[0] or "").encode("utf-8").ljust(12) + ("" if attrs[1] is None else str(attrs[1])).encode().rjust(12)
    with open(os.path.join(folder, stem + ".dbf"), "wb") as f:
        f.write(dbf + b"\x1a")
    with open(os.path.join(folder, stem + ".cpg"), "w") as f:
        f.write("UTF-8")


def test_publish_keeps_finished_output(spark, sf001):
    out = scratch()
    df = B.measure_district_area(spark, sf001)
    calls = []

    def write(path):
        calls.append(path)
        write_csv(df, path)

    path, written = publish(spark, out, "districts", write)
    assert written and os.path.exists(os.path.join(path, "_SUCCESS"))
    again, written_again = publish(spark, out, "districts", write)
    assert again == path and not written_again and len(calls) == 1
    back = read_csv(spark, path, df.schema)
    assert back.count() == df.count()
    assert not [n for n in os.listdir(out) if not n.startswith("_") and n != "districts"]


@pytest.mark.parametrize("rural_first", [False, True])
def test_bands_are_found_by_their_upper_header(spark, rural_first):
    folder = scratch()
    urban, rural = ["Tổng thành thị", "1. Thành thị", *[None] * 6], ["Tổng nông thôn", "2. Nông thôn", *[None] * 6]
    top = ["province", "district", "ward", "total", *(rural + urban if rural_first else urban + rural)]
    sizes = [None, "1", "2", "3", "4", "5", "6", "7+"]
    # Made-up household counts: urban ones from 10, rural ones from 20.
    counts = [*range(20, 28), *range(10, 18)] if rural_first else [*range(10, 18), *range(20, 28)]
    counts[3] = "#N/A"
    rows = [(1, ["T"]), (2, ["U"]), (3, top), (4, [None, None, None, None, *sizes, *sizes]), (5, [None, "Quận 1", "Phường Bến", 100.0, *counts]), (6, [])]
    with open(os.path.join(folder, "h.xlsx"), "wb") as f:
        f.write(_xlsx({"Sheet1": rows, "Notes": [(5, ["a note"])]}))
    first, second = (r.asDict() for r in workbook.read_household_workbooks(spark, folder).orderBy("row_no").collect())
    expected = {"u_size" + str(k): 10 + k for k in range(1, 8)} | {"r_size" + str(k): 20 + k for k in range(1, 8)}
    expected["r_size3" if rural_first else "u_size3"] = None
    labels = {"source_file": "h.xlsx", "sheet": "Sheet1", "row_no": 0, "province": None, "district": "Quận 1", "ward": "Phường Bến", "total": 100}
    assert first == labels | {"urban_total": 10, "rural_total": 20} | expected
    assert {v for k, v in second.items() if k not in labels} == {None} and second["row_no"] == 1


@pytest.mark.parametrize("indent", [None, 1])
@pytest.mark.parametrize("split", ["150", "134217728"])
def test_a_large_collection_is_read_by_many_tasks(spark, indent, split):
    folder = scratch()
    # Made-up names that hold what begins and ends features.
    names = ["plain", '"}', "{", "}]}", "\\", '\\"{', 'a "b" {"type": "Feature"}', "é{\n}", None, ""]
    square = [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.5], [0.0, 0.0]]]
    shape = lambda k: [None, {"type": "Polygon", "coordinates": square}, {"type": "MultiPolygon", "coordinates": [square] * (k % 7)}][k % 3]
    expected = []
    for part in range(2):
        features = [{"type": "Feature", "properties": {"name": names[k % 10], "n": k, "more": {"a": {}}}, "geometry": shape(k)} for k in range(part, 60, 2)]
        body = {"type": "FeatureCollection", "crs": {"type": "name", "properties": {"name": "x"}}, "features": features, "end": {"type": "none"}}
        with open(os.path.join(folder, f"{part}.geojson"), "w", encoding="utf-8") as f:
            json.dump(body, f, indent=indent, ensure_ascii=False)
        expected += [(str(f["properties"]["n"]), f["properties"]["name"], None if f["geometry"] is None else 1 if f["geometry"]["type"] == "Polygon" else len(f["geometry"]["coordinates"])) for f in features]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = geojson.read_geojson(spark, folder, ["n", "name"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["n"], r["name"], r["geometry"] and len(r["geometry"]["polygons"])) for r in found) == sorted(expected)

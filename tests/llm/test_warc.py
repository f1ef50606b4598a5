import hashlib
import re

import pytest

from wardlink.llm.warc import archive_pages, read_archives, write_archives


def expected(rows, least=100):
    first = {}
    for i, html in rows:
        if len((html or "").encode()) >= least and i is not None:
            first[html] = min(i, first.get(html, i))
    out = []
    for i, html in rows:
        payload = (html or "").encode()
        refers = first.get(html) if html and first.get(html, i) != i else None
        out.append((i, len(payload), hashlib.sha256(payload).hexdigest(), "response" if refers is None else "revisit", refers))
    return sorted(out, key=str)


def stored(spark, path):
    number = lambda s: int(m[1]) if s and (m := re.fullmatch(r"<urn:page:(\d+)>", s)) else None
    return sorted(((number(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to)) for r in read_archives(spark, path).collect()), key=str)


def test_payloads_that_look_like_records(spark, tmp_path):
    # Made-up pages that hold the bytes of record starts, some with lengths that lead astray.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {}\r\n\r\nbody\r\n\r\n"
    trap = "".join(fake.format(n) for n in (4, 4, 0, 70, 9999)) + "WARC/1.1\r\n"
    rows = [(i, [f"page {i} é\r\n\r\n", "", None, "same " * 30, trap + str(i), trap * 2, fake.format(4) * 3, "WARC/1.1\r\n"][i % 8]) for i in range(80)]
    rows.append((None, "same " * 30))
    table = spark.createDataFrame([(i, f"http://a/{i}\r\nX: y", h, "x") for i, h in rows], "page_id long, url string, html string, digest string")
    write_archives(table.repartition(3), str(tmp_path / "warc"))
    assert stored(spark, str(tmp_path / "warc")) == expected(rows)


def test_lengths_that_lead_nowhere(spark, tmp_path):
    # Made-up record starts whose lengths point to themselves, backwards or beyond any number.
    fake = "a WARC/1.1\r\nContent-Length: {}\r\n\r\nbody"
    rows = [(k, fake.format(n) * 2) for k, n in enumerate([*range(-80, 0, 3), -(10**18), 2**63 - 1, 2**63, 10**30, "x"])]
    table = spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, url string, html string").coalesce(1)
    write_archives(table, str(tmp_path / "warc"))
    assert stored(spark, str(tmp_path / "warc")) == expected(rows)


def test_records_across_read_splits(spark, tmp_path):
    rows = [(i, f"{i} " * (i % 90) + "WARC/1.1\r\n" * (i % 5 == 0)) for i in range(400)]
    write_archives(spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, url string, html string").coalesce(1), str(tmp_path / "warc"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
    try:
        assert stored(spark, str(tmp_path / "warc")) == expected(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "warc"))
    assert read_archives(spark, str(tmp_path / "warc")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_page_comes_back(spark, data_root, folder):
    pages = spark.read.parquet(f"{data_root}/{folder}/pages.parquet").select("page_id", "html").collect()
    found = sorted((tuple(r) for r in archive_pages(spark, f"{data_root}/{folder}").collect()), key=str)
    assert found == expected([tuple(r) for r in pages])

"""Archives written and read back."""

import hashlib

import pytest

from eventmarts.llm.archives import page_archives_job, page_records, read_archives, read_records, resolve_revisits, write_archives

LONG = "<p>é" + "x" * 1200


def test_round_trip_with_revisits(spark, scratch):
    pages = [(1, "http://a/1", LONG), (7, "http://a/7", LONG), (3, None, LONG), (4, "http://a b\n/4", "short"),
             (5, "http://a/5", "short"), (6, "http://a/6", None), (7, "http://a/7", LONG), (None, "http://a/", LONG)]
    table = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest int")
    files = write_archives(resolve_revisits(page_records(table)), f"{scratch}/archives")
    found = sorted(((r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                    for r in read_archives(files).collect()), key=repr)
    expected = []
    for page, _, html in pages:
        data = (html or "").encode()
        revisit = len(data) >= 1000 and page != 7
        expected.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                         7 if revisit else None))
    assert found == sorted(expected, key=repr)
    blocks = [(h["warc-type"], b) for f in files.collect() for h, b in read_records(f.path)]
    assert all(LONG.encode() not in block for kind, block in blocks if kind == "revisit")


def test_no_pages(spark, scratch):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(resolve_revisits(page_records(table)), f"{scratch}/archives")).count() == 0


def test_damaged_payload_is_noticed(spark, scratch):
    import gzip

    table = spark.createDataFrame([(1, "http://a/1", "some text")], "page_id long, url string, html string")
    files = write_archives(resolve_revisits(page_records(table)), f"{scratch}/archives")
    path = files.first().path
    data = gzip.open(path).read().replace(b"some text", b"SOME text")
    with gzip.open(path, "wb") as file:  # deliberately corrupted for this test
        file.write(data)
    with pytest.raises(Exception, match="damaged"):
        read_archives(files).collect()


def test_all_pages_come_back(spark, odd):
    assert page_archives_job(spark, odd).count() == spark.read.parquet(f"{odd}/pages.parquet").count()

import hashlib
import time

import numpy as np
import pytest

from tidewater.llm import warc

SCHEMA = "page_id long, url string, html string, payload string"


def test_archives_read_back(spark):
    long, other = "é" * 700, "<p>" + "x" * 2_000_000
    pages = [(1, None, None), (2, "http://a/", ""), (3, "a b\r\nc", "x\r\n\r\ny"), (4, "u", long), (9, "u", long), (5, "u", long), (6, "v", other), (7, "v", "short"), (8, "w", "short")]
    pages += [(100 + i, "http://b/", f"<html>page {i} " + "common words " * (i % 90)) for i in range(900)]
    df = spark.createDataFrame([(*p, "clash") for p in pages], SCHEMA)
    manifest, folder = warc.archive_pages(df)
    got = {r.page_id: r for r in warc.read_archives(manifest, folder).collect()}
    newest = {}
    for page_id, _, html in pages:
        data = (html or "").encode()
        if len(data) >= 1_000:
            newest[data] = max(page_id, newest.get(data, page_id))
    for page_id, _, html in pages:
        data, record = (html or "").encode(), got[page_id]
        refers_to = newest.get(data, page_id)
        assert record.payload_digest == hashlib.sha1(data).hexdigest() and record.payload_bytes == len(data)
        if refers_to == page_id:
            assert (record.record_type, record.refers_to, bytes(record.payload)) == ("response", None, data)
        else:
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", refers_to, None)


def test_dictionary_leads_and_records_stand_alone():
    records = [warc.build_record(i, "u", (f"<li>{i}</li>" * 300).encode(), None, "2024-01-01T00:00:00Z") for i in range(400)]
    frames = list(warc.compress_archive(records))
    assert frames[0][:4] == b"\x5d\x2a\x4d\x18" and len(frames) == 401
    assert list(warc.read_archive(b"".join(frames))) == records
    assert list(warc.read_archive(frames[0] + frames[7])) == [records[6]]


def test_archives_of_few_records_have_a_dictionary_too():
    date = "2024-01-01T00:00:00Z"
    one = [warc.build_record(1, None, b"", None, date)]
    large = [warc.build_record(i, "u", bytes([65 + i]) * 3_000_000 + b"<p>end", None, date) for i in range(3)]
    noise = [warc.build_record(1, "u", np.random.default_rng(1).bytes(500_000), None, date)]
    for records in (one, one * 2, one * 63, one * 64, one * 500, large, noise):
        frames = list(warc.compress_archive(records))
        assert frames[0][:4] == b"\x5d\x2a\x4d\x18" and len(frames) == len(records) + 1
        assert list(warc.read_archive(b"".join(frames))) == records
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_archive(b"".join(frames)[:-5]))


def test_reading_time_follows_the_number_of_records():
    record = warc.build_record(1, "u", np.random.default_rng(1).bytes(3_000), None, "2024-01-01T00:00:00Z")

    def seconds(n):
        archive = b"".join(warc.compress_archive([record] * n))
        start = time.perf_counter()
        assert sum(1 for _ in warc.read_archive(archive)) == n
        return time.perf_counter() - start

    assert min(seconds(16_000) for _ in range(3)) < 16 * min(seconds(2_000) for _ in range(3))


def test_empty_table(spark):
    manifest, folder = warc.archive_pages(spark.createDataFrame([], SCHEMA))
    assert warc.read_archives(manifest, folder).count() == 0

"""Archives follow the WARC, CDXJ and ZIP formats, so that other tools can read them."""

import gzip
import io
import json
import zipfile
from datetime import datetime, timezone

import pytest

from tillstar.llm import archives
from tillstar.session import ship_package

PAGES = "page_id long, url string, html string"


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def warc_records(data):
    """Headers and block of every record, read by the rules of the format alone."""
    rest = gzip.decompress(data)
    while rest:
        head, _, rest = rest.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        n = int(fields["Content-Length"])
        assert version == "WARC/1.1" and rest[n : n + 4] == b"\r\n\r\n"
        yield fields, rest[:n]
        rest = rest[n + 4 :]


def test_records_and_index_are_standard(spark, scratch):
    # Made-up pages; two share a payload.
    pages = [(1, "http://www.b.org:80/X y?q=1#top", "<p>same</p>"), (2, "https://a.org/", "<p>same</p>"), (3, "http://a.org/z", "")]
    when = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    stored = archives.write_archives(spark.createDataFrame(pages, PAGES).coalesce(1), scratch, captured=when).collect()
    records, lines = [], []
    for row in stored:
        with zipfile.ZipFile(row.path) as z:
            assert z.testzip() is None
            data, index = z.read(archives.DATA), z.read(archives.INDEX).decode().splitlines()
        assert index == sorted(index)
        for key, stamp, entry in (line.split(" ", 2) for line in index):
            entry = json.loads(entry)
            at = int(entry["offset"])
            ((fields, _),) = warc_records(data[at : at + int(entry["length"])])
            assert (fields["WARC-Target-URI"], fields["WARC-Payload-Digest"]) == (entry["url"], entry["digest"])
            lines.append((key, stamp))
        records += warc_records(data)
    assert sorted(lines) == [("org,a)/", "20240506070809"), ("org,a)/z", "20240506070809"), ("org,b)/x%20y?q=1", "20240506070809")]
    assert len({f["WARC-Record-ID"] for f, _ in records}) == 3 and {f["WARC-Date"] for f, _ in records} == {"2024-05-06T07:08:09Z"}
    by_id = {f["X-Page-Id"]: (f, block.partition(b"\r\n\r\n")) for f, block in records}
    assert by_id["1"][1][0].startswith(b"HTTP/1.1 200") and by_id["1"][1][2] == b"<p>same</p>"
    again, block = by_id["2"]
    assert again["WARC-Type"] == "revisit" and again["WARC-Profile"].endswith("/revisit/identical-payload-digest")
    assert again["WARC-Refers-To-Target-URI"] == pages[0][1] and block[2] == b""


@pytest.mark.parametrize("wide", [False, True])
def test_directory_of_other_writers(wide):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        with z.open("plain/ü.txt", "w", force_zip64=wide) as f:
            f.write(b"stored as it is")
        z.writestr("packed", b"x" * 999, zipfile.ZIP_DEFLATED)
        z.comment = b"a comment after the directory"
    plain, packed = archives.read_directory(out, len(out.getvalue()))
    assert (plain.name, plain.method, packed.method) == ("plain/ü.txt", 0, 8)
    assert out.getvalue()[plain.start : plain.start + plain.size] == b"stored as it is"
    with pytest.raises(ValueError):
        archives.read_directory(io.BytesIO(b"no archive"), 10)


def test_long_pages_repeated_rows_and_missing_ids(spark, scratch):
    long = "<b>\r\n\r\n</b>" * 300_000
    pages = [(1, "http://a/", long), (2, "http://b/", long + "!"), (4, "c", "x"), (4, "c", "x"), (None, "d", "x"), (None, None, "only without id")]
    stored = archives.write_archives(spark.createDataFrame(pages, PAGES), scratch)
    got = archives.read_archives(stored, scratch, batch_bytes=1 << 20).collect()
    assert {r.page_id: r.payload.decode() for r in got if r.page_id in (1, 2)} == {1: long, 2: long + "!"}
    assert sorted((r.url, r.record_type, r.refers_to) for r in got if r.payload_bytes < 100) == [
        ("", "response", None), ("c", "response", None), ("c", "response", None), ("d", "revisit", 4)
    ]


def test_no_pages(spark, scratch):
    stored = archives.write_archives(spark.createDataFrame([], PAGES), scratch)
    assert archives.read_archives(stored, scratch).count() == 0

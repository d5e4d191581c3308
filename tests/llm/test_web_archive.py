"""Pages read back from the packages, and ZIP directories of several kinds."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pytest

from proofsheet.llm.web_archive import archive_folder, mark_revisits, parse_record, read_records, warc_record, write_packages, zip_members

LONG = "<p>\u00fcber</p>\r\n\r\n" * 20


def test_pages_survive(spark):
    rows = [(5, "http://a/ b\n", LONG), (3, None, LONG), (7, "x", LONG), (1, "u", "short"), (2, "u", "short"), (4, "u", None),
            (None, "u", LONG), (3, "again", LONG), (8, "u", "z" * 99), (9, "u", "z" * 99), (10, "u", "z" * 100), (11, "u", "z" * 100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    packages = write_packages(mark_revisits(pages), archive_folder(spark))
    got = sorted(read_records(packages).collect(), key=str)
    assert len(got) == len(rows)
    html = {f"urn:page:{'' if i is None else i}": (h or "").encode() for i, _, h in rows}
    for r in got:
        body = html[r.record_id]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert r.type == "revisit" or r.payload == body
    assert sorted((r.record_id, r.refers_to) for r in got if r.type == "revisit") == [
        ("urn:page:", "urn:page:3"), ("urn:page:11", "urn:page:10"), ("urn:page:5", "urn:page:3"), ("urn:page:7", "urn:page:3")]
    assert {r.url for r in got} >= {"http://a/%20b%0A", ""}
    empty = write_packages(mark_revisits(pages.limit(0)), archive_folder(spark))
    assert read_records(empty).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_zip_members(monkeypatch, wide):
    if wide:  # makes zipfile write the ZIP64 forms for small files
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("a.txt", "first member")
        package.writestr("\u00fc/b", b"")
        package.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)
        package.writestr("c", b"PK\5\6 last")
        package.comment = b"a comment"
    data = out.getvalue()
    members = zip_members(io.BytesIO(data), len(data))
    assert {k: data[a:a + n] for k, (a, n) in members.items()} == {"a.txt": b"first member", "\u00fc/b": b"", "c": b"PK\5\6 last"}
    with pytest.raises(ValueError, match="not a ZIP"):
        zip_members(io.BytesIO(b"x" * 50), 50)


def test_package_of_another_writer(spark, tmp_path):
    # Made-up pages; the third file is in no index, and one record is in two.
    record = lambda i: warc_record(i, f"http://a/{i}", b"page %d" % i, hashlib.sha256(b"page %d" % i).hexdigest(), None, "2024-01-01T00:00:00Z")
    files = {"one.warc.gz": [gzip.compress(record(i)) for i in (1, 2)], "two.warc": [record(3), record(4)],
             "three.warc.gz": [gzip.compress(record(i)) for i in (5, 6)]}
    lines = {name: [f"a)/{{{i} 20240101000000 " + json.dumps({"offset": str(len(b"".join(parts[:i]))), "length": str(len(parts[i])), "filename": name})
                    for i in range(2)] for name, parts in files.items()}
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as package:
        for name, parts in files.items():
            package.writestr(f"archive/{name}", b"".join(parts))
        package.writestr("indexes/a.cdxj", "\n".join(lines["one.warc.gz"]))
        package.writestr("indexes/b.cdx.gz", gzip.compress("\n".join(['!meta 0 {"format": "cdxj"}', lines["one.warc.gz"][0], *lines["two.warc"]]).encode()))
        package.writestr("indexes/b.idx", 'a)/ 20240101000000 {"offset": 0, "length": 9, "filename": "b.cdx.gz"}')
    got = read_records(spark.createDataFrame([(f"file://{tmp_path}/other.wacz",)], "path string")).collect()
    assert sorted((r.url, bytes(r.payload)) for r in got) == [(f"http://a/{i}", b"page %d" % i) for i in range(1, 7)]


def test_payload_is_compared_with_its_digest():
    # Made-up pages, one of them deliberately changed after its digest was taken.
    digest = hashlib.sha256(b"page").hexdigest()
    matches = lambda record: parse_record(record)["digest_matches"]
    sound = warc_record(1, "u", b"page", digest, None, "2024-01-01T00:00:00Z")
    assert matches(sound) is True
    assert matches(sound.replace(b"\r\n\r\npage", b"\r\n\r\npale")) is False
    assert matches(warc_record(2, "u", b"page", digest, 1, "2024-01-01T00:00:00Z")) is None
    base32 = base64.b32encode(hashlib.sha1(b"page").digest())
    assert matches(sound.replace(b"sha256:" + digest.encode(), b"sha1:" + base32)) is True
    body = b"2\r\npa\r\n2;x\r\nge\r\n0\r\n\r\n"
    chunked = warc_record(3, "u", body, digest, None, "2024-01-01T00:00:00Z")
    assert matches(chunked) is False
    # As long as the header that it replaces, so that the record's length holds.
    assert matches(chunked.replace(b"Content-Type: text/html; charset=utf-8", b"Transfer-Encoding: chunked".ljust(38))) is True

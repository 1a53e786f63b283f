import hashlib
import io
import zipfile

import pytest
from pyarrow import BufferReader

from tickerlake.llm.web_archive import read_archives, write_archives
from tickerlake.llm.zip_members import stored_members


def test_pages_come_back_with_revisits(spark, tmp_path):
    big, other = "<p>é</p>" * 200, "y" * 1000
    rows = [(1, "http://a.test/ x?q=é", big), (2, None, big), (9, "u", big), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "u", other), (6, "u", other), (-8, "u", "z" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as payload", "'y' as digest")
    archives = write_archives(pages, str(tmp_path / "archives"))
    found = read_archives(archives).collect()
    assert len(found) == len(rows)
    texts = {i: html or "" for i, _, html in rows}
    for r in found:
        body = texts[r.page_id].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert r.payload == (None if r.record_type == "revisit" else body)
    assert {r.page_id: r.refers_to for r in found if r.record_type == "revisit"} == {1: 9, 2: 9}
    assert next(r.url for r in found if r.page_id == 1) == "http://a.test/ x?q=é"
    assert read_archives(write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_members_are_found_through_either_directory(limit, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as archive:
        archive.comment = b"any comment"
        for name in ("first.txt", "second é.txt"):
            with archive.open(name, "w", force_zip64=True) as f:
                f.write(f"text of {name}".encode())
    data = held.getvalue()
    found = {m.name: data[m.offset : m.offset + m.size].decode() for m in stored_members(BufferReader(data))}
    assert found == {n: f"text of {n}" for n in ("first.txt", "second é.txt")}


def test_what_is_no_stored_archive_is_refused():
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a", "a" * 100)
    with pytest.raises(ValueError, match="compressed"):
        stored_members(BufferReader(held.getvalue()))
    with pytest.raises(ValueError, match="not a ZIP"):
        stored_members(BufferReader(b"text"))

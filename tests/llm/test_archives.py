"""Archive packages: round trips, and directories that Python's own writer made."""

import zipfile

from pyarrow import fs

from terrace.llm.archives import read_packages, stored_members, with_revisits, write_packages


def test_round_trip_with_revisits(spark, scratch):
    long = b"<html>" + b"x" * 200
    rows = [(3, "http://a/\r\nb", long), (1, None, long), (2, "http://c", b"short"), (5, "http://c", b"short"), (9, "http://d", None), (7, "", "é\r\n\r\n".encode() * 40)]
    records = with_revisits(spark.createDataFrame(rows, "id long, url string, payload binary")).repartition(3)
    got = {r.id: r for r in read_packages(write_packages(records, f"{scratch}/packages")).collect()}
    assert {i: (r.url, r.payload_bytes) for i, r in got.items()} == {i: (u, len(p or b"")) for i, u, p in rows}
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {3: 1}
    assert all(bytes(r.payload) == (p or b"") for i, u, p in rows if (r := got[i]).record_type == "response")
    assert got[3].payload is None and got[3].payload_digest == got[1].payload_digest


def test_no_records(spark, scratch):
    records = with_revisits(spark.createDataFrame([], "id long, url string, payload binary"))
    assert read_packages(write_packages(records, f"{scratch}/none")).count() == 0


def test_finds_members_with_64_bit_sizes_and_comments(scratch):
    path = f"{scratch}/own.zip"
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"a comment"
        with package.open("wide", "w", force_zip64=True) as member:
            member.write(b"stored bytes")
        package.writestr("packed", b"z" * 100, zipfile.ZIP_DEFLATED)
        package.writestr("näme", b"more")
    with fs.LocalFileSystem().open_input_file(path) as file:
        members = stored_members(file)
        assert sorted(members) == ["näme", "wide"]
        start, size = members["wide"]
        file.seek(start)
        assert file.read(size) == b"stored bytes"


def test_reads_a_64_bit_directory(scratch, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)  # makes Python write the ZIP64 end records
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    path = f"{scratch}/wide.zip"
    with zipfile.ZipFile(path, "w") as package:
        for i in range(5):
            package.writestr(f"m{i}", bytes([65 + i]) * (60 + i))
    with fs.LocalFileSystem().open_input_file(path) as file:
        for name, (start, size) in stored_members(file).items():
            file.seek(start)
            i = int(name[1])
            assert file.read(size) == bytes([65 + i]) * (60 + i)

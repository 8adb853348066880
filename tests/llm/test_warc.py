"""Archives: round trip, and reading what is left of damaged ones."""

import gzip
import hashlib

from classpulse.llm import warc

HTML = "<p>" + "é long page " * 20


def test_round_trip(spark, tmp_path):
    rows = [(5, "http://a/b c", HTML), (3, None, HTML), (9, "u", HTML), (3, "u", HTML), (None, "u", HTML)]
    rows += [(1, "u", None), (2, "u", ""), (4, "u", "short"), (6, "u", "short"), (7, "u\r\nX: y", HTML + "\r\n\r\nWARC/1.1")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    folder = f"{tmp_path}/archives"
    warc.write_archives(pages.repartition(3), folder)
    got = warc.read_archives(spark, folder).collect()
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        again = html == HTML and i != 3
        expected.append((i or 0, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", 3 if again else 0))
    found = [(r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or 0) for r in got]
    assert sorted(found) == sorted(expected)


def test_archives_are_cut_by_bytes(spark, tmp_path):
    # Pages of hex digits, made up for the test, compress to about half their size.
    pages = spark.range(400).selectExpr(
        "id as page_id", "'u' as url", "concat_ws('', transform(sequence(1, 1 + id % 40), i -> sha2(concat(id, ':', i), 256))) as html"
    )
    folder = tmp_path / "archives"
    warc.write_archives(pages.coalesce(1), str(folder), archive_bytes=150_000)
    sizes = [f.stat().st_size for f in folder.glob("part-*")]
    assert len(sizes) > 2 and max(sizes) <= 150_000
    got = warc.read_archives(spark, str(folder))
    assert got.count() == 400 and got.where("problem is not null").count() == 0


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_sound_records_of_damaged_archives_are_read():
    digest = lambda b: hashlib.sha256(b).hexdigest()
    members = [warc._member(i, "u", b"page %d " % i * 50, digest(b"page %d " % i * 50), 0, None) for i in range(5)]
    plain = [gzip.decompress(m) for m in members]
    whole = b"".join(members)
    assert [r["page_id"] for r in warc.salvage(whole + plain[0])] == [0, 1, 2, 3, 4, 0]
    # Deliberately damaged for the test: a flipped byte, a false start between records, a cut-off end.
    second = bytearray(members[1])
    second[len(second) // 2] ^= 0xFF
    damaged = members[0] + bytes(second) + b"WARC/1.0 \x1f\x8b\x08" + members[2] + plain[3].replace(b"page 3", b"page X") + plain[4] + members[0][:-9]
    rows = list(warc.salvage(damaged))
    assert [r.get("page_id") for r in rows] == [0, None, 2, None, 4, None]
    assert all(r["problem"] for r in rows if r["record_type"] == "gap")
    assert sum(r["length"] for r in rows) == len(damaged)


def test_all_records_of_one_gzip_member_are_read():
    payloads = [b"page %d " % i * 50 for i in range(3)]
    plain = [gzip.decompress(warc._member(i, "u", p, hashlib.sha256(p).hexdigest(), 0, None)) for i, p in enumerate(payloads)]
    whole = gzip.compress(b"".join(plain))
    assert [(r["page_id"], r["payload"]) for r in warc.salvage(whole)] == list(enumerate(payloads))
    # Deliberately damaged for the test: a changed record in between and left-over bytes at the end.
    damaged = gzip.compress(plain[0] + plain[1].replace(b"page 1", b"page X") + plain[2] + b"left over")
    assert [(r["record_type"], r.get("page_id")) for r in warc.salvage(damaged)] == [
        ("response", 0), ("gap", None), ("response", 2), ("gap", None)
    ]

"""ARC files become WARC files with the same pages, and pages are read back from them."""

import gzip
import hashlib
import io

from pyspark.sql import functions as F

from adyield.llm import archives, jobs

LONG = b"<p>" + b"long page " * 200


def arc(version, *records):
    """Bytes of an ARC file made up for the test: (fields but the length, block) per record."""
    block = f"{version} 0 maker\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    out = b"filedesc://old.arc 0.0.0.0 19970801000000 text/plain %d\n%b" % (len(block), block)
    return out + b"".join(b"\n%b %d\n%b" % (line.encode(), len(body), body) for line, body in records)


def page(number, body, end=b"\r\n"):
    return end.join([b"HTTP/1.0 200 OK", b"x-page-id: %d" % number, b"", body])


def test_arc_records_follow_their_version_and_lengths():
    one = "http://a.example/with space 192.0.2.7 19970801123456 text/html"
    two = "http://b.example/ 192.0.2.8 20000101000000 text/html 200 - - 99 old.arc"
    tricky = page(1, b"<p>\r\n\r\nhttp://x 1.1.1.1 19990101000000 text/html 4\nabcd")
    for version, line in ((1, one), (2, two)):
        found = list(archives.arc_records(io.BytesIO(arc(version, (line, tricky), ("dns:a.example" + line[line.index(" 19") if version == 1 else line.index(" 192") :], b"1.2.3.4"), (line, page(2, b"", b"\n"))) + b"\n")))
        assert [r["kind"] for r in found] == ["warcinfo", "response", "resource", "response"]
        assert found[1]["header"] + found[1]["payload"] == tricky and found[1]["url"] == line.split(" 192.0")[0]
        assert found[3]["payload"] == b"" and found[3]["header"].endswith(b"\n\n")
    cut = list(archives.arc_records(io.BytesIO(arc(1, (one, page(1, b"whole text")))[:-4])))
    assert cut[1]["truncated"] and cut[1]["payload"] == b"whole " and list(archives.arc_records(io.BytesIO(b""))) == []


def test_converted_archives(spark, tmp_path):
    line = "http://a.example/{0} 192.0.2.7 199708{1} text/html"
    one = arc(1, (line.format(1, "01123456"), page(1, LONG)), (line.format(2, "02"), page(2, b"\xff\xfe\x00 short \r\n\r\n")), (line.format(3, "03"), page(3, LONG)))
    other = arc(1, (line.format(4, "04"), page(4, LONG + b"!")), (line.format(5, "05"), page(5, LONG)), (line.format(6, "06"), page(6, b"\xff\xfe\x00 short \r\n\r\n")), (line.format(7, "07"), page(7, b"")))
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.arc").write_bytes(one)
    (tmp_path / "in" / "other.arc.gz").write_bytes(gzip.compress(other[:300]) + gzip.compress(other[300:]))
    archives.convert_arc(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    found = {r["url"] or r["record_id"]: r for r in archives.read_warc(spark, str(tmp_path / "out")).collect()}
    at = lambda number: found[f"http://a.example/{number}"]
    assert sorted(r["record_type"] for r in found.values()) == sorted(["warcinfo"] * 2 + ["response"] * 5 + ["revisit"] * 2)
    assert at(5)["payload"] == LONG and at(2)["payload"] == at(6)["payload"] == b"\xff\xfe\x00 short \r\n\r\n" and at(7)["payload"] == b""
    assert {at(n)["refers_to_id"] for n in (1, 3)} == {at(5)["record_id"]}
    assert at(1)["payload_digest"] == hashlib.sha1(LONG).hexdigest() and at(1)["payload_bytes"] is None and b"x-page-id: 1" in at(1)["header"]
    assert at(1)["date"] == "1997-08-01T12:34:56Z" and at(2)["date"] == "1997-08-02T00:00:00Z"

    pages = {r["page_id"]: tuple(r)[1:] for r in jobs.converted_archives(spark, str(tmp_path / "in")).collect()}
    digest = lambda body: hashlib.sha1(body).hexdigest()
    assert pages[1] == pages[3] == (len(LONG), digest(LONG), "revisit", 5) and pages[5] == (len(LONG), digest(LONG), "response", None)
    assert pages[7] == (0, digest(b""), "response", None) and len(pages) == 7

    # The same archive converts to the same records again, and one of another writer has digests in base 32.
    archives.convert_arc(spark, str(tmp_path / "in"), str(tmp_path / "again"), rank=F.lit(None))
    again = archives.read_warc(spark, str(tmp_path / "again"), payloads=False)
    assert {r["record_id"] for r in again.collect()} == {r["record_id"] for r in found.values()}
    assert archives._hex_digest("sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ") == digest(b"")


def test_archives_without_records(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "empty.arc").write_bytes(b"")
    assert jobs.converted_archives(spark, str(tmp_path / "in")).count() == 0

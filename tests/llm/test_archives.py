import gzip

from freightlens.llm.archives import convert_arc, read_arc, read_warc

# Made-up legacy archives, one of each version, with the same page in both and one cut off.
PAGE = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n" + b"\xff\x00 not UTF-8 \r\n\r\nWARC/1.0\r\n" * 9
HEAD1 = b"1 0 Made\nURL IP-address Archive-date Content-type Archive-length\n"
HEAD2 = b"2 0 Made\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
OLD = (b"filedesc://a.arc 0.0.0.0 19961011120000 text/plain %d\n%s\n" % (len(HEAD1), HEAD1)
       + b"http://a.example/x y 1.2.3.4 19970102030405 text/html %d\n%s\n" % (len(PAGE), PAGE)
       + b"dns:a.example 1.2.3.4 bad text/dns 3\nabc\n")
NEW = (b"filedesc://b.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 b.arc %d\n%s\n" % (len(HEAD2), HEAD2)
       + b"http://b.example/ 1.2.3.4 20010203040506 text/html 200 - - 99 b.arc %d\n%s\n" % (len(PAGE), PAGE)
       + b"http://b.example/cut 1.2.3.4 20010203040506 text/html 200 - - 99 b.arc 50\nonly this")


def test_both_versions_convert_and_read_back(spark, tmp_path):
    arc, warc = tmp_path / "arc", tmp_path / "warc"
    arc.mkdir()
    (arc / "a.arc").write_bytes(OLD)
    (arc / "b.arc.gz").write_bytes(gzip.compress(NEW[:300]) + gzip.compress(NEW[300:]))
    assert {(r.url, r.truncated) for r in read_arc(spark, str(arc)).where("url NOT LIKE 'filedesc%'").collect()} == {
        ("http://a.example/x y", False), ("dns:a.example", False), ("http://b.example/", False), ("http://b.example/cut", True)}
    convert_arc(spark, str(arc), str(warc))
    rows = {r.url or r.record_id: r for r in read_warc(spark, str(warc)).collect()}
    assert sorted(r.type for r in rows.values()) == ["response"] * 3 + ["revisit"] + ["warcinfo"] * 2
    first, again = rows["http://a.example/x y"], rows["http://b.example/"]
    assert (first.type, first.date, bytes(first.http + first.payload)) == ("response", "1997-01-02T03:04:05Z", PAGE)
    assert (again.type, again.refers_to, again.digest, len(again.payload)) == ("revisit", first.record_id, first.digest, 0)
    assert rows["dns:a.example"].date == "1970-01-01T00:00:00Z" and bytes(rows["dns:a.example"].payload) == b"abc"
    assert all(r.record_id.startswith("<urn:uuid:") and len(r.record_id) == 47 for r in rows.values())

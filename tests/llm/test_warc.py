import base64
import hashlib
import io

import pytest

from optiledger.llm.warc import CorruptArchive, build_record, parse_record, read_archives, read_frames, write_archives, write_frames

DATE = "2024-01-01T00:00:00Z"


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string")


def test_round_trip_and_revisits(spark, tmp_path):
    rows = [(i, f"http://a.example/{i}?q=é x", f"<p>page {i % 40}</p>" * (i % 7), "x") for i in range(300)]
    rows += [(900, None, None, None), (901, "http://b.example/", "", None), (None, "u\r\nX: y", "<p>no id</p>", None),
             (902, "http://c.example/", "é" * 3_000_000, None), (903, "http://c.example/", "same", None),
             (903, "http://c.example/", "same", None)]
    archives = write_archives(pages(spark, rows).repartition(3), str(tmp_path))
    got = read_archives(archives).collect()
    assert len(got) == len(rows)
    last = {}
    for i, _, html, _ in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if i is None else i)
    by_id = {r.page_id: r for r in got}
    for i, url, html, _ in rows:
        r, payload = by_id[i], (html or "").encode()
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.url == (url or "about:blank")
        if i is None or last[html or ""] == i:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", last[html or ""], None)


def test_small_payloads_can_stay_responses(spark, tmp_path):
    rows = [(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abc", ""), (4, "u", "abc", "")]
    got = read_archives(write_archives(pages(spark, rows), str(tmp_path), min_revisit_bytes=3)).collect()
    assert {r.page_id: r.refers_to for r in got} == {1: None, 2: None, 3: 4, 4: None}
    assert read_archives(write_archives(pages(spark, []), str(tmp_path / "none"))).count() == 0


def test_damage_is_found():
    records = [build_record(i, "http://a.example/", b"text %d " % i * 50, None, DATE) for i in range(500)]
    out = io.BytesIO()
    assert write_frames(out, iter(records)) == 500
    data = out.getvalue()
    assert data[:4] == bytes.fromhex("5d2a4d18")
    assert list(read_frames(io.BytesIO(data))) == records
    with pytest.raises(CorruptArchive):
        list(read_frames(io.BytesIO(data[:-9])))
    for broken in (records[0][:-1], records[0].replace(b"text 0", b"test 0", 1), b"HTTP/1.1 200 OK\r\n\r\n",
                   records[0].replace(b"WARC-Type", b"WARC-Tipe")):
        with pytest.raises(CorruptArchive):
            parse_record(broken)

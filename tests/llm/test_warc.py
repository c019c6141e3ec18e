import hashlib

import zstandard

from linecraft.llm import warc

SCHEMA = "page_id bigint, url string, html string, digest string, n int"
LONG = "<p>é</p>\r\n" * 200


def pages(spark):
    rows = [(1, "http://a.example/x y", LONG), (5, None, LONG), (3, "http://b.example/\r\nWARC-Type: x", LONG),
            (4, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", ""), (9, "u", "b" * 3_000_000), (9, "u", "b" * 3_000_000)]
    return spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)


def test_round_trip(spark, out_dir):
    warc.write_archives(pages(spark), out_dir, frame_bytes=3000)
    rows = warc.read_archives(spark, out_dir).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in rows) == [
        (1, "revisit", 5), (3, "revisit", 5), (4, "response", None), (5, "response", None), (6, "response", None),
        (7, "response", None), (8, "response", None), (9, "response", None), (9, "response", None)]
    html = {r.page_id: (r.html or "").encode() for r in pages(spark).collect()}
    for r in rows:
        assert r.payload_bytes == len(html[r.page_id]) and r.payload_digest == hashlib.sha1(html[r.page_id]).hexdigest()
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == html[r.page_id]
    assert {r.url for r in rows if r.page_id in (1, 3, 5)} == {"http://a.example/x%20y", "http://b.example/%0D%0AWARC-Type:%20x", None}


def test_files_are_seekable_bundles(spark, out_dir):
    warc.write_archives(pages(spark).repartition(3), out_dir, bundle_bytes=100, frame_bytes=3000)
    files = [bytes(r.content) for r in spark.read.format("binaryFile").load(out_dir).collect()]
    assert len(files) > 1
    seen = 0
    for content in files:
        whole = b"".join(zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True).read(1 << 24) for _ in [0])
        assert whole.startswith(b"WARC/1.1\r\n")
        for page_id, frame, offset in warc.record_index(content):
            assert warc.fetch(content, frame, offset).page_id == page_id
            seen += 1
    assert seen == 9


def test_empty_table(spark, out_dir):
    warc.write_archives(pages(spark).limit(0), out_dir)
    assert warc.read_archives(spark, out_dir).count() == 0

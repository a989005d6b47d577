"""Archives round trip, roll over, and are the same for the same pages."""

import glob
import gzip
import hashlib
import re

from lexitally.llm.staging import work_dir
from lexitally.llm.warc import _ordered_records, read_warc, write_warc


def test_round_trip(spark):
    big, other = "é<p>" * 300, "x" * 1000
    pages = [
        (1, "http://a/ b\n", big), (2, "http://b/", big), (3, None, big), (4, "http://c/", ""), (5, "u", None), (6, "u", "short"),
        (7, "u", "short"), (8, "u", other), (None, "u", big), (3, None, big), (9, "u", "\r\n\r\nWARC/1.1\r\n" * 100),
    ]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, size string")
    folder = work_dir(spark, "archives")
    manifest = write_warc(df, folder, roll_bytes=600)
    assert manifest.agg({"records": "sum"}).first()[0] == len(pages)
    got = read_warc(spark, folder).collect()
    want = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first = 3 if html == big and page_id in (1, 2) else None
        want.append((page_id or 0, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if first else "response", first or 0, None if first else payload))
    rows = [(r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or 0, r.payload and bytes(r.payload) if r.payload is not None else None) for r in got]
    key = lambda r: r[:5]
    assert sorted(rows, key=key) == sorted(want, key=key)

    again = work_dir(spark, "archives")
    write_warc(df.repartition(3), again, roll_bytes=600)
    files = lambda d: {p.rsplit("/", 1)[1]: open(p, "rb").read() for p in glob.glob(f"{d.removeprefix('file:')}/*.warc.gz")}
    assert files(folder) == files(again) and len(files(folder)) > 2
    assert all(gzip.decompress(data).startswith(b"WARC/1.1\r\n") for data in files(folder).values())


def test_empty_table(spark):
    folder = work_dir(spark, "archives")
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert write_warc(df, folder).count() == 0 and read_warc(spark, folder).count() == 0


def test_pages_are_shuffled_once(spark, capsys):
    df = spark.createDataFrame([(1, "u", "x" * 1000), (2, "u", "x" * 1000)], "page_id long, url string, html string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _ordered_records(df, "page_id", "url", "html").explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert len(shuffled) > 1 and sum("html" in columns for columns in shuffled) == 1

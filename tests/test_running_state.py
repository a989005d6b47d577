"""How running counts keep their totals in the state store."""

from lexitally.operators.tokenize import whitespace_tokens
from lexitally.sources import read_line_feed
from lexitally.streaming.running import counted_stream
from lexitally.streaming.runner import AVAILABLE_NOW, run_until_done, start


def test_totals_share_entries_that_split_as_words_are_added(spark, tmp_path):
    folder, cp, out = str(tmp_path / "in"), str(tmp_path / "cp"), str(tmp_path / "out")
    expected, seen = [], {}
    for words in (range(300), range(100, 2600), range(0, 2600, 7)):
        line = " ".join(f"w{i}" for i in words)
        spark.createDataFrame([(0, "f", line)], "seq bigint, feed string, value string").coalesce(1).write.mode("append").parquet(folder)
        feed = read_line_feed(spark, folder, schema="seq bigint, feed string, value string")
        query = start(counted_stream(whitespace_tokens(feed, line="value"), buckets=1), cp, path=out, trigger=AVAILABLE_NOW)
        run_until_done(query)
        for i in words:
            seen[i] = seen.get(i, 0) + 1
            expected.append((f"w{i}", seen[i]))
    assert sorted((r.word, r["count"]) for r in spark.read.parquet(out).collect()) == sorted(expected)
    stored = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert 0 < max(stored) < 20

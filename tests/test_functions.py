"""Column functions against hand-worked cases and brute-force Python equivalents."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lexitally.functions import (
    console_line,
    generated_string,
    message_line,
    normalized_words,
    payload_text,
    strip_final_cr,
    tuple_line,
    utf16_units,
    whitespace_split,
)
from lexitally.operators.dedup import header_record_id

# Line -> (whitespace words, normalized words).
TOKENIZER_CASES = [
    ("a b", ["a", "b"], ["a", "b"]),
    ("a  b", ["a", "", "b"], ["a", "b"]),
    (" a", ["", "a"], ["a"]),
    ("a  ", ["a"], ["a"]),
    ("", [""], []),
    (" ", [], []),
    ("\t \u000b", [], []),
    ("a\tb", ["a", "b"], ["a", "b"]),
    ("a\u000bb", ["a", "b"], ["a", "b"]),
    ("a\fb\rc", ["a", "b", "c"], ["a", "b", "c"]),
    ("a b", ["a b"], ["a", "b"]),
    ("Don't STOP_2-go", ["Don't", "STOP_2-go"], ["don", "t", "stop_2", "go"]),
    ("Café Über", ["Café", "Über"], ["caf", "ber"]),
    ("İx", ["İx"], ["i", "x"]),
    ("中文 词", ["中文", "词"], []),
    ("keeper's -- lamp", ["keeper's", "--", "lamp"], ["keeper", "s", "lamp"]),
    ("😀 x😀y", ["😀", "x😀y"], ["x", "y"]),
    ("K", ["K"], ["k"]),
]


def java_whitespace_split(line: str) -> list[str]:
    """String.split("\\s") as the JVM does it: trailing empty strings removed."""
    if line == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in TOKENIZER_CASES], "line string")
    got = df.select("line", whitespace_split("line").alias("ws"), normalized_words("line").alias("nw"))
    result = {r.line: (r.ws, r.nw) for r in got.collect()}
    for line, ws, nw in TOKENIZER_CASES:
        assert result[line] == (ws, nw), line


def test_null_line_gives_no_words(spark):
    df = spark.createDataFrame([(None,)], "line string")
    row = df.select(whitespace_split("line").alias("ws"), normalized_words("line").alias("nw")).first()
    assert row.ws is None and row.nw is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\x0b\f\r ab_9-'İÉ😀", max_size=12), min_size=1, max_size=30))
def test_whitespace_split_equals_jvm_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.ws for r in df.select("i", whitespace_split("line").alias("ws")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == java_whitespace_split(s), repr(s)


def test_strip_final_cr_removes_one(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("a\rb",), ("\r",), ("a",)], "v string")
    got = [r.l for r in df.select(strip_final_cr("v").alias("l")).collect()]
    assert got == ["a", "a\r", "a\rb", "", "a"]


def test_utf16_units(spark):
    words = ["", "a", "abcde", "😀😀😀", "a😀😀", "é", "中文", "é"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.n for r in df.select(utf16_units("w").alias("n")).collect()]
    assert got == [len(w.encode("utf-16-be")) // 2 for w in words]
    assert got[3] == 6 and got[4] == 5


def test_renderings(spark):
    df = spark.createDataFrame([("a", 2), ("", 10)], "word string, count bigint")
    rows = df.select(console_line(), message_line(), tuple_line()).collect()
    assert [tuple(r) for r in rows] == [("a : 2", "a: 2", "(a,2)"), (" : 10", ": 10", "(,10)")]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=30))
def test_payload_text_replaces_maximal_subparts(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, value binary")
    got = {r.i: r.t for r in df.select("i", payload_text("value").alias("t")).collect()}
    for i, p in enumerate(payloads):
        assert got[i] == p.decode("utf-8", "replace")


def test_payload_text_examples(spark):
    df = spark.createDataFrame([(bytes([0x61, 0xFF, 0x62]),), (None,)], "value binary")
    got = [r.t for r in df.select(payload_text("value").alias("t")).collect()]
    assert got == ["a�b", None]


def test_generated_string(spark):
    ids = spark.range(0, 50)
    got = [r.s for r in ids.select(generated_string("id", 42).alias("s")).orderBy("id").collect()]
    assert got[:3] == ["a91867c7e1", "590dd1ac9c", "77d58fd743"]
    assert got == [hashlib.md5(f"42:{i}".encode()).hexdigest()[:10] for i in range(50)]
    other = [r.s for r in ids.select(generated_string("id", 7).alias("s")).orderBy("id").collect()]
    assert other != got


def test_record_id_must_be_all_digits(spark):
    values = ["12", "12\n", "", "1a"]
    df = spark.createDataFrame([(v,) for v in values], "v string").selectExpr(
        "v", "array(named_struct('key', 'gen_id', 'value', cast(v AS binary))) AS headers"
    )
    assert {r.v: r.id for r in df.select("v", header_record_id().alias("id")).collect()} == {
        "12": 12, "12\n": None, "": None, "1a": None
    }


def test_normalized_words_are_the_same_in_every_locale(spark):
    """Turkish lower-cases I to a letter outside ASCII; words must not follow it."""
    locale = spark._jvm.java.util.Locale
    before = locale.getDefault()
    df = spark.createDataFrame([("LIGHT café İX KG",)], "v string")
    try:
        locale.setDefault(locale.forLanguageTag("tr-TR"))
        assert df.select(normalized_words("v")).first()[0] == ["light", "caf", "i", "x", "kg"]
    finally:
        locale.setDefault(before)

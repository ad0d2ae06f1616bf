import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakehold.sources import records as R


def _csv(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(R.csv_records(F.col("t")).alias("r")).collect()[0].r


def test_csv_quotes_and_line_endings(spark):
    text = 'a,"b,c",d\r\n1,"x ""q"" y",\r\n"multi\nline",2,3\n\n4,5\r\n'
    expected = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    assert _csv(spark, text) == expected


def test_csv_lone_quotes(spark):
    for text in ('5" pipe,3\na,b"\n', '"a"b"c,d\n1,2', 'x,"open\n1,2', '""\n,\n"a""",b'):
        assert _csv(spark, text) == [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def test_csv_long_quoted_field(spark):
    assert _csv(spark, '"' + '""x' * 50_000 + '",b' + ",c" * 20_000)[0][:2] == ['"x' * 50_000, "b"]


def test_csv_bom_stays_in_header(spark):
    assert _csv(spark, "\ufeffAny,b\n1,2\n")[0] == ["\ufeffAny", "b"]


cell = st.text(alphabet=st.sampled_from(list('ab ,"\né')), max_size=6)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(cell, min_size=1, max_size=4), min_size=1, max_size=4))
def test_csv_matches_python_reader(spark, rows):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\r\n").writerows(rows)
    text = buf.getvalue()
    expected = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    assert _csv(spark, text) == expected


def test_json_elements_keep_number_kinds(spark):
    df = spark.createDataFrame([('[{"a": 2}, {"a": 2.0}, "s", null, 1.5]',), ("[1, 2",), ("{}",), ("[] x",)], "t string")
    out = [r.e for r in df.select(R.json_elements(F.col("t")).alias("e")).collect()]
    assert out[0] == ['{"a":2}', '{"a":2.0}', '"s"', "null", "1.5"]
    assert out[1] is None and out[2] is None and out[3] is None


def test_text_lines(spark):
    df = spark.createDataFrame([("a\r\nb\rc\n",), ("",), ("x\n\n",)], "t string")
    out = [r.l for r in df.select(R.text_lines(F.col("t")).alias("l")).collect()]
    assert out == [["a", "b", "c"], [], ["x", ""]]


def test_utf8_check(spark):
    df = spark.createDataFrame([(bytearray(b"\xc3\xa9"),), (bytearray(b"\xc3\x28"),)], "c binary")
    out = [r.t for r in df.select(R.decoded_text(F.col("c")).alias("t")).collect()]
    assert out == ["é", None]


def test_csv_long_quoted_field_and_text_after_quote(spark):
    long = "x" * 100_000
    text = 'a,b\r\n"' + long + '",2\r\n"ab"c,\ufeff"q"\r\n'
    expected = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    assert _csv(spark, text) == expected

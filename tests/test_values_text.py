"""Number, time, Pig Latin, word and delimited-field expressions."""

import pytest
from pyspark.sql import functions as F
from stackline.functions.text import pig_latin, pig_latin_by_token, words
from stackline.functions.values import is_bad, parse_float, parse_int, parse_timestamp


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [("0", 0), ("+5", 5), ("-12", -12), ("1.0", None), ("", None),
                                           (" 5", None), ("99999999999", None), ("1f", None)])
def test_parse_int(spark, text, expected):
    assert _one(spark, parse_int, text) == expected


@pytest.mark.parametrize("text,expected", [(".923", 0.923), ("-.12", -0.12), ("1.0", 1.0), ("12", 12.0),
                                           ("1f", None), ("1.", None), ("1e5", None), ("", None)])
def test_parse_float(spark, text, expected):
    got = _one(spark, parse_float, text)
    assert (got is None and expected is None) or abs(got - expected) < 1e-6


def test_is_bad_separates_missing_from_malformed(spark):
    df = spark.createDataFrame([(None,), ("",), ("7",), ("x",)], "v string")
    assert [r[0] for r in df.select(is_bad(F.col("v"), "int")).collect()] == [False, False, False, True]


@pytest.mark.parametrize("text,ok", [("2019-03-10 02:30:00", True), ("0000-00-00 00:00:00", False),
                                     ("2019-02-30 10:00:00", False), ("2019-02-28 10:00:60", False),
                                     ("2019-02-28 24:00:00", False), ("2019-2-28 10:00:00", False)])
def test_parse_timestamp(spark, text, ok):
    assert (_one(spark, parse_timestamp, text) is not None) == ok


# Made-up words and phrases with their Pig Latin.
PIG = [("hello", "ellohay"), ("string", "ingstray"), ("queen", "ueenqay"), ("Apple", "appleyay"),
       ("yes", "yesyay"), ("rhythm", "rhythmay"), ("hello world", "ello worldhay"), ("hm, ok", ", okhmay"),
       ("", "ay"), (None, ""), ("Ärger", "erärgay"), ("  ", "  ay")]


@pytest.mark.parametrize("text,expected", PIG)
def test_pig_latin(spark, text, expected):
    assert _one(spark, pig_latin, text) == expected


@pytest.mark.parametrize("text,expected", [("hello world", "ellohay orldway"), ("", ""), ("  a\tb  ", "ayay bay"),
                                           (None, "")])
def test_pig_latin_by_token(spark, text, expected):
    assert _one(spark, pig_latin_by_token, text) == expected


def test_words(spark):
    assert _one(spark, words, "Don't STOP-me, Ärger 42x!") == ["don", "t", "stop", "me", "ärger", "42x"]

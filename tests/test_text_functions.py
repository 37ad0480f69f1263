"""Scalar rules on rows built here."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlink.functions.text import (concat_fields, group_in_fours, normalize_text, ratio_band,
                                       strip_phone_punctuation, to_text, truncated_ratio)


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_normalize_strips_unicode_space_and_lowercases(spark):
    df = spark.createDataFrame([("\tABC ",), (" Ümlaut　",), ("\x1cx\x1f",), (None,), ("a  b",)], "s string")
    assert col_values(df, normalize_text(F.col("s"))) == ["abc", "ümlaut", "x", "", "a  b"]


def test_normalize_is_idempotent_and_keeps_case_when_asked(spark):
    df = spark.createDataFrame([(" MiXed ",)], "s string")
    once = normalize_text(F.col("s"))
    assert col_values(df, normalize_text(once)) == col_values(df, once) == ["mixed"]
    assert col_values(df, normalize_text(F.col("s"), case_sensitive=True)) == ["MiXed"]


def test_no_unicode_normalization(spark):
    # Composed and decomposed accents stay different.
    df = spark.createDataFrame([("é",), ("é",)], "s string")
    a, b = col_values(df, normalize_text(F.col("s")))
    assert a != b


def test_concat_skips_blank_parts(spark):
    df = spark.createDataFrame([("a", "", "b"), ("", "", ""), (None, "x", None)], "p string, q string, r string")
    assert col_values(df, concat_fields([F.col("p"), F.col("q"), F.col("r")])) == ["a b", "", "x"]


def test_card_grouping_and_phone_punctuation(spark):
    df = spark.createDataFrame([("9965189212087126", "(810)178-0899"), ("996518921208712", "(810) 178-0899")],
                               "card string, phone string")
    assert col_values(df, group_in_fours(F.col("card"))) == ["9965 1892 1208 7126", "9965 1892 1208 712"]
    assert col_values(df, strip_phone_punctuation(F.col("phone"))) == ["8101780899", "810 1780899"]


def test_ratio_truncates_and_bands(spark):
    df = spark.createDataFrame([(2, 3), (3, 3), (0, 0), (299, 1000), (8, 10)], "m long, c long")
    ratios = col_values(df, truncated_ratio(F.col("m"), F.col("c")))
    assert ratios == [0.666, 1.0, None, 0.299, 0.8]
    bands = spark.createDataFrame([(1.0,), (0.8,), (0.3,), (0.299,), (None,)], "r double")
    assert col_values(bands, ratio_band(F.col("r"))) == ["perfect", "good", "wrong", "miss", None]


def test_to_text_renders_types_like_an_export(spark):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("amount", T.DoubleType()),
                           T.StructField("ts", T.TimestampType()), T.StructField("s", T.StringType())])
    ts = dt.datetime(2021, 3, 4, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(7, 110000.5, ts, "NA"), (None, None, None, None)], schema)
    out = df.select(to_text(F.col("n"), T.LongType()), to_text(F.col("amount"), T.DoubleType(), 2),
                    to_text(F.col("ts"), T.TimestampType()), to_text(F.col("s"), T.StringType())).collect()
    assert tuple(out[0]) == ("7", "110000.50", "2021/03/04", "NA")
    assert tuple(out[1]) == ("", "", "", "")

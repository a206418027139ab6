"""Key normalisation agrees with plain Python on generated values (an exact round trip per value)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from petreach.functions.ids import customer_id_text
from petreach.functions.text import WHITESPACE, normalize_email, normalize_segment

_TEXT = st.text(alphabet=st.sampled_from(list("aBcZ@._-1é Ü") + list(WHITESPACE[:12]) + [" ", "　"]), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=20))
def test_normalize_email_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "e STRING")
    got = [r[0] for r in df.select(normalize_email("e")).collect()]
    assert got == [v.strip().lower() for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("abcXYZ_ ") + ["\t"]), max_size=15), min_size=1, max_size=20))
def test_normalize_segment_matches_word_capitalisation(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s STRING")
    got = [r[0] for r in df.select(normalize_segment("s")).collect()]
    expected = [" ".join(w[:1].upper() + w[1:].lower() for w in v.strip().replace("_", " ").split(" ")) for v in values]
    assert got == expected


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.integers(min_value=-(2**53), max_value=2**53).map(float),
                          st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)), min_size=1, max_size=20))
def test_double_ids_print_without_fraction_or_exponent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d DOUBLE")
    got = [r[0] for r in df.select(customer_id_text("d", T.DoubleType())).collect()]
    for v, text in zip(values, got):
        if v == int(v):
            assert text == str(int(v))
        else:
            assert "e" not in text.lower() and float(text) == v

"""Statement patterns and event fields on hand-made cases."""

import json

import pytest
from pyspark.sql import functions as F
from faultline.operators.workload import statement_pattern

STATEMENTS = {
    "SELECT a1 FROM t2 WHERE x = 'it''s -- not a comment' -- but this is '\n AND y>=1.5e3": "select a1 from t2 where x = ? and y>=?",
    "select 1, 2 ,3,'x' , ? from t": "select ? from t",
    "/* 'open */ select 'a/*b*/' /* never closed 'x'": "select ?",
    "select 'never closed 1": "select ?",
    "a - 1 / 2 -3": "a - ? / ? -?",
    "''": "?",
    "": "",
}


@pytest.mark.parametrize("text", STATEMENTS)
def test_statement_pattern(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(statement_pattern(F.col("t"))).first()[0] == STATEMENTS[text]


def test_a_long_quoted_text_is_one_value(spark):
    text = "select '" + "it''s " * 200_000 + "'"
    assert spark.createDataFrame([(text,)], "t string").select(statement_pattern(F.col("t"))).first()[0] == "select ?"

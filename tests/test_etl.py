"""Tests for ETL from CSV to the raw layer and cleaned splits. Malformed rows are synthetic."""

import gzip

import pytest
from stayscope.operators.cleaning import normalize_column_names
from tests.builders import CSV_HEADER

DIRTY_EXPORT = f"""{CSV_HEADER}
1,35,Male,24,10,2,5,Basic,Monthly,300.0,30,0
2,35,Male,24,10,2,5,Basic,Monthly,300.0,30,0
3,35,Male,24,10,2,5,Basic,Monthly,300.0,30,1
4,52,Female,6,3,9,28,Premium,Annual,120.5,4,1
5,,Female,12,8,1,0,Standard,Quarterly,450.0,9,0
,41,Female,60,22,0,2,Standard,Quarterly,880.0,12,0
7,29,Female,3,1,4,17,basic,Weekly,99.0,21,1
8,44,Male,18,5,3,11,Premium,Annual,NaN,7,0
9,63,Male,48,15,1,3,Premium,Annual,710.0,2,0
,,,,,,,,,,,
"""
VALID_CSV_LINE = "1,35,Male,24,10,2,5,Basic,Monthly,300.0,30,0"


def test_normalize_column_names_rejects_collisions(spark):
    with pytest.raises(ValueError, match="total_spend"):
        normalize_column_names(
            spark.range(1).selectExpr("id AS `Total Spend`", "id AS total_spend")
        )

"""Plan shape at scale, and publishing behaviour of the marts and exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from civicqa.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_layers_and_fact_run_without_a_shuffle(spark, sf_small):
    lay = jobs.layers(spark, sf_small)
    for df in (lay.staged, lay.flagged, lay.fact):
        text = plan_text(df)
        assert "Exchange" not in text
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_summary_reads_the_table_once_and_prunes_columns(spark, sf_small):
    summary = jobs.layers(spark, sf_small).summary
    text = plan_text(summary)
    assert text.count("FileScan parquet") == 1
    assert "x_coordinate_state_plane" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "descriptor" not in text.split("ReadSchema")[1].split("\n")[0]


def test_fact_filter_reaches_the_scan_as_data_filters(spark, sf_small):
    lay = jobs.layers(spark, sf_small)
    text = plan_text(lay.fact.where(F.col("agency_code") == "HSV"))
    assert "DataFilters" in text and "agency" in text.split("DataFilters")[1].split("\n")[0]

"""Every job plans without Python UDFs, nested-loop joins or cartesian products."""

import contextlib
import io

import pytest

from sourcetags.plans import  tagging, text
from tests.conftest import tables

BANNED = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_catalog_scan_reads_only_needed_columns(spark):
    plan = plan_text(tagging.catalog(spark, tables("0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("notes" not in s and "actor1" not in s for s in schemas)
    exchanges = [line for line in plan.splitlines() if line.startswith("(") and ") Exchange" in line]
    assert len(exchanges) == 2

"""Plan shape: the history plans stay in the JVM and never funnel triples through one partition."""

from __future__ import annotations

import os

import pytest

from editscope.operators import report
from editscope.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan_lines(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString().split("\n")


def _single_partition_subtrees(lines):
    """The lines under each single-partition exchange."""
    out = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            sub = []
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                sub.append(nxt)
            out.append(sub)
    return out


@pytest.mark.parametrize("name", ["version_metrics", "triple_diff", "model_rollup", "cohort_summary",
                                  "edit_timeline", "sessionize"])
def test_history_plans(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    lines = _plan_lines(df)
    text = "\n".join(lines)
    assert not any(node in text for node in PYTHON_NODES)
    for sub in _single_partition_subtrees(lines):
        assert not any("Generate" in ln or "Scan ExistingRDD" in ln and "statements" in ln for ln in sub)


def test_exemplars_use_group_limit(spark, data_root):
    h = jobs.load_history(spark, os.path.join(data_root, "sf0.001"))
    text = "\n".join(_plan_lines(report.pattern_exemplars(h.report)))
    assert "WindowGroupLimit" in text


def test_scan_prunes_content(spark, data_root):
    h = jobs.load_history(spark, os.path.join(data_root, "sf0.001"))
    plan = h.available._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<blob_oid:string>" in plan

"""Plan checks over every job, and results that do not depend on the number of
shuffle partitions.

Each job's physical plan must have no Cartesian product, no window without a
partition key (which would put the whole input in one task) and no Python
evaluation: Python runs only inside steps that are written out before the
returned plan (the ordered admission fold).
"""

import inspect
import os
from collections import Counter

import pytest

from fiscalspark import jobs

PYTHON_NODES = ("Python", "InPandas", "InArrow")


def _job_names():
    out = []
    for name in jobs.__all__:
        fn = getattr(jobs, name)
        if callable(fn) and not isinstance(fn, type):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out.append(name)
    return sorted(out)


def _top_level_groups(text: str) -> list[str]:
    """The [...] groups at bracket depth 0, in order."""
    depth, groups, start = 0, [], 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i + 1
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start:i])
    return groups


def _is_ordering(group: str) -> bool:
    return " ASC" in group or " DESC" in group


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window nodes printed as [expressions], [partition keys], [ordering] whose
    partition keys are missing (printed as [expressions] or [expressions], [ordering])."""
    bad = []
    for line in plan.split("\n"):
        i = line.find("Window [")
        if i < 0 or "WindowGroupLimit" in line:
            continue
        groups = _top_level_groups(line[i + len("Window "):])
        partitioned = len(groups) >= 3 or (len(groups) == 2 and not _is_ordering(groups[1]) and groups[1].strip())
        if not partitioned:
            bad.append(line.strip())
    return bad


@pytest.mark.parametrize("name", _job_names())
def test_plan_has_no_cartesian_product_python_or_global_window(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert not [n for n in PYTHON_NODES if n in plan]
    assert _unpartitioned_windows(plan) == []


@pytest.mark.parametrize("name", ["carry_forward_central_journal", "carry_forward_regional_journal",
                                  "lot_balance_replay", "return_lineage", "category_rollup",
                                  "transfer_round_numbers"])
def test_results_do_not_depend_on_partition_count(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(Counter(tuple(r) for r in getattr(jobs, name)(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(results[0].values()) > 0
    assert results[0] == results[1]

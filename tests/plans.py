"""Plan text for assertions about scans, joins and Python nodes."""

from __future__ import annotations


def formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def assert_no_python(df) -> None:
    text = formatted_plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in text, f"{node} in plan"

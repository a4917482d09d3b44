"""Physical plan metrics that indicate whether a query will scale."""

from __future__ import annotations

import contextlib
import io
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class PlanSummary:
    """Counts of the expensive operators in a plan, plus the read schemas and pushed filters of its scans."""

    text: str
    shuffles: int
    single_task_shuffles: int
    broadcasts: int
    cross_joins: int
    python_steps: int
    read_schemas: tuple[str, ...]
    pushed_filters: tuple[str, ...]

    def __str__(self) -> str:
        return (
            f"{len(self.read_schemas)} scans, {self.shuffles} shuffles ({self.single_task_shuffles} into one"
            f" task), {self.broadcasts} broadcasts, {self.cross_joins} cross joins,"
            f" {self.python_steps} Python steps"
        )


def summarize_plan(df: DataFrame) -> PlanSummary:
    """Summarize the physical plan of ``df`` without executing it."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    plan_text = stdout.getvalue()
    operators = re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)
    return PlanSummary(
        text=plan_text,
        shuffles=operators.count("Exchange"),
        single_task_shuffles=plan_text.count("Arguments: SinglePartition"),
        broadcasts=operators.count("BroadcastExchange"),
        cross_joins=operators.count("CartesianProduct")
        + operators.count("BroadcastNestedLoopJoin"),
        python_steps=sum(
            bool(re.search("Python|Pandas|InArrow", operator)) for operator in operators
        ),
        read_schemas=tuple(re.findall(r"^ReadSchema: (.*)", plan_text, re.MULTILINE)),
        pushed_filters=tuple(
            re.findall(r"^PushedFilters: \[(.*)\]", plan_text, re.MULTILINE)
        ),
    )

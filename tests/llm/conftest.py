from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import physical_plan


@pytest.fixture
def built_ins_only(monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Fail the test if any DataFrame it writes uses a Python UDF or a cross join."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    yield
    forbidden_nodes = (
        "EvalPython",
        "InArrow",
        "InPandas",
        "CartesianProduct",
        "NestedLoopJoin",
    )
    assert plans and not [
        node for node in forbidden_nodes for plan in plans if node in plan
    ]

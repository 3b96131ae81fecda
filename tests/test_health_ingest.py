"""Health records read back from their graph, and ids taken from renamed columns."""

import pytest

from graphloom import vocab as V
from graphloom.operators.lift import Mapping, lift_records


def test_ids_come_from_a_renamed_column(spark):
    records = spark.createDataFrame([("a1", "first"), (None, "none")], "code string, label string")
    graph = lift_records(records, Mapping(field_aliases={"code": "id", "label": "name"})).collect()
    assert {r.s for r in graph} == {V.BASE_URI + "resource/a1"}
    assert {(r.p, r.o) for r in graph} >= {(V.FIELD_NS + "id", "a1"), (V.FIELD_NS + "name", "first")}

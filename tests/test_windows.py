"""Time windows: open by default, half-open when bounded, on records and on the change stream."""

from __future__ import annotations

import os
import tempfile

from graphloom.plans import records as RP
from graphloom.streaming import incremental as INC
from tests.oracle import assert_same


def test_open_window_keeps_every_record(spark, sf001):
    assert_same(RP.updated_window_records(spark, sf001), sf001, RP.UPDATED_WINDOW_SQL)


def test_bounded_window_is_half_open(spark, sf001):
    got = RP.updated_window_records(spark, sf001, RP.WINDOW_SINCE, RP.WINDOW_UNTIL)
    assert_same(got, sf001, RP.UPDATED_IN_WINDOW_SQL)


def test_stream_with_a_window(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="graphloom-stream-"), "out")
    got = INC.stream_incremental_export(spark, sf001, INC.WINDOW_SINCE, INC.WINDOW_UNTIL, out_dir=out)
    assert_same(got, sf001, INC.INCREMENTAL_EXPORT_IN_WINDOW_SQL)

"""Stopping the router at any offsets and resuming gives no gaps or repeats."""

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rillet.plans import cdc as C
from rillet.plans import jobs as J
from rillet.sources.topics import read_records

from .compare import crash_before_save, rows_of

stops = st.dictionaries(st.integers(0, 3), st.integers(0, 60), max_size=4)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(stop=stops, max_records=st.sampled_from([None, 5, 40]), fail_at=st.sampled_from([None, 0, 1]))
def test_stop_anywhere_then_resume(spark, sf0001, stop, max_records, fail_at):
    out = tempfile.mkdtemp(prefix="rillet-prop-")
    records = read_records(spark, sf0001, "change_log", for_parsing=False)
    J.CanalRouter(spark, records, out).run(max_records=max_records, stop=stop)
    if fail_at is not None:
        try:
            crash_before_save(J.CanalRouter(spark, records, out), fail_at).run(max_records=max_records)
        except RuntimeError:
            pass
    J.CanalRouter(spark, records, out).run(max_records=max_records)
    got = rows_of(J.CanalRouter(spark, records, out).routed(), ("value",))
    assert len(got) == len(set(got))
    assert set(got) == set(rows_of(C.canal_routed_rows(spark, sf0001), ("value",)))
    assert os.path.isdir(out)


def test_routed_rows_equal_summed_data_sizes(spark, sf001):
    from pyspark.sql import functions as F

    from rillet.operators import cdc

    recs = read_records(spark, sf001, "change_log", for_parsing=False).select("partition", "offset", "value").distinct()
    m = cdc.with_canal_fields(recs, ["partition", "offset"]).withColumn("reason", cdc.canal_reject_reason())
    sizes = m.where((F.col("type") == "INSERT") & F.col("reason").isNull()).agg(F.sum("data_size")).first()[0]
    total = J.write_counts(spark, sf001).agg(F.sum("rows")).first()[0]
    assert total == sizes

"""Properties over generated changelogs: retractions reproduce the current
table, whatever the order of deletes, revivals and transfers."""

from __future__ import annotations

from hypothesis import HealthCheck, example, given, settings, strategies as st
from pyspark.sql import functions as F

from keyflow.operators import aggregates, changelog

EMP_SCHEMA = ("msg_key string, msg_offset long, "
              "value struct<department:string,salary:int>")

records = st.lists(
    st.tuples(st.sampled_from(["e1", "e2", "e3", "e4", None]),
              st.one_of(st.none(), st.tuples(st.sampled_from(["d1", "d2", "d3"]),
                                             st.one_of(st.none(), st.integers(0, 2_000_000_000))))),
    min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records)
@example([("e1", ("d2", 0)), ("e1", ("d2", None))])  # retracted salary 0, current salary null
def test_signed_changes_sum_to_current_table(spark, recs):
    rows = [(k, i, None if v is None else {"department": v[0], "salary": v[1]}) for i, (k, v) in enumerate(recs)]
    log = spark.createDataFrame(rows, EMP_SCHEMA)
    signed = changelog.signed_changes(log, ["department", "salary"], block_width=3)
    live = {r["msg_key"]: r["s"] for r in signed.groupBy("msg_key").agg(F.sum("sign").alias("s")).collect()}
    current = changelog.latest_per_key(log)
    current_keys = {r["msg_key"] for r in current.collect()}
    assert {k for k, s in live.items() if s == 1} == current_keys
    assert all(s in (0, 1) for s in live.values())

    by_signs = {tuple(r) for r in aggregates.signed_salary_measures(signed).collect()}
    snapshot = current.select(F.col("value.department").alias("department"), F.col("value.salary").alias("salary"))
    by_table = {tuple(r) for r in aggregates.salary_measures(snapshot.where(F.col("department").isNotNull())).collect()}
    assert by_signs == by_table

    # Plain-Python fold of the changelog, in offset order.
    state = {}
    for k, v in recs:
        if k is None:
            continue
        if v is None:
            state.pop(k, None)
        else:
            state[k] = v
    assert current_keys == set(state)

"""Property tests: version merges and upserts against a plain-Python model."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridloom.operators.relational import latest, upsert

keys = st.sampled_from(["A", "B", " A", None])
rows = st.lists(
    st.tuples(keys, st.integers(0, 3), st.integers(1, 5), st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))),
    min_size=0, max_size=25,
)


def model_latest(data):
    best = {}
    for k, y, line, v in data:
        cand = (line, float("-inf") if v is None else v, v)
        if (k, y) not in best or cand[:2] > best[(k, y)][:2]:
            best[(k, y)] = cand
    return sorted(((k, y, c[0], c[2]) for (k, y), c in best.items()), key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(1, 4))
def test_latest_matches_model_for_any_order(spark, data, parts):
    df = spark.createDataFrame(list(reversed(data)), "k string, y int, line long, v double").repartition(parts)
    got = sorted((tuple(r) for r in latest(df, ["k", "y"], ["line"], ["v"]).collect()), key=repr)
    assert got == model_latest(data)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=rows, updates=st.dictionaries(st.tuples(keys, st.integers(0, 3)), st.floats(-5, 5, allow_nan=False), max_size=6))
def test_upsert_matches_model(spark, base, updates):
    b = spark.createDataFrame(base, "k string, y int, line_no long, value double")
    u = spark.createDataFrame([(k, y, v) for (k, y), v in updates.items()], "k string, y int, value double")
    got = sorted((tuple(r) for r in upsert(b, u, ["k", "y"]).collect()), key=repr)
    expected = {(k, y): v for k, y, _, v in model_latest(base)}
    expected.update(updates)
    assert got == sorted(((k, y, v) for (k, y), v in expected.items()), key=repr)

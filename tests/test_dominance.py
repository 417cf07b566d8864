"""The overtaking count against a brute-force pairwise count on random points with ties."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfmark.operators.dominance import count_overtaking

points = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=0, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(pts=points)
def test_matches_brute_force(spark, pts):
    rows = [(f"p{i}", x, y) for i, (x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, "id string, x int, y int")
    got = {r.id: r.n for r in count_overtaking(df, "id", "x", "y").collect()}
    want = {i: sum(1 for _, x2, y2 in rows if x2 < x and y2 > y) for i, x, y in rows}
    assert got == want

"""The keyed upsert against a row-by-row model of the merge."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfmark.operators.merge import Upsert, with_load_order
from shelfmark.schemas import CATALOGUE
from shelfmark.sources.tables import with_row_id

RECORDS = "seq bigint, ups string, title string, genre string, ratings string, price decimal(7,2), reason string"
WORDS = ["Zero", "One", "Two", "Three", "Four", "Five", "Six", "Seven"]


def fixed_code(r):
    if r in WORDS:
        return str(WORDS.index(r))
    if r is not None and len(r) == 1 and r.isdigit() and r.isascii():
        return r
    return "8"


def reference_code(r):
    return str(WORDS.index(r)) if r in WORDS else "8"


def model(catalogue, rows, policy):
    """Apply rows one by one in seq order."""
    cat = {c[5]: list(c) for c in catalogue}
    next_id = max([c[0] for c in catalogue], default=0) + 1
    outcomes = []
    for seq, ups, title, genre, ratings, price, reason in sorted(rows, key=lambda r: r[0]):
        if reason is None and ups is None:
            reason = "key_null"
        stored = None
        if reason is None:
            if policy == "fixed":
                stored = fixed_code(ratings)
            else:
                stored = ratings if ups in cat else reference_code(ratings)
                if stored is not None and stored not in ("0", "1", "2", "3", "4", "5", "7", "8", "9"):
                    reason = "rating_domain"
        if reason is None and price is not None and price <= 0:
            reason = "price_not_positive"
        if reason is not None:
            outcomes.append((seq, "reject", reason))
        elif ups in cat:
            cat[ups][1:5] = [title, genre, stored, price]
            outcomes.append((seq, "update", None))
        else:
            cat[ups] = [next_id, title, genre, stored, price, ups]
            next_id += 1
            outcomes.append((seq, "insert", None))
    return sorted(tuple(v) for v in cat.values()), sorted(outcomes)


def run(spark, catalogue, rows, policy):
    target = spark.createDataFrame(catalogue, CATALOGUE)
    records = with_load_order(with_row_id(spark.createDataFrame(rows, RECORDS)), ["seq"])
    up = Upsert(records, target, policy)
    cat = sorted(tuple(r) for r in up.catalogue.collect())
    outs = sorted((r.seq, r.outcome, r.reason) for r in up.rows.collect())
    return cat, outs


CATALOGUE_ROWS = [(1, "t", "g", "3", Decimal("10.00"), "A"), (2, "t", "g", "2", Decimal("20.00"), "B")]
SCENARIO = [
    (0, "C", "Three", "30.00"), (1, "A", "Four", "11.00"), (2, "B", "5", "21.00"),
    (3, "D", "Six", "40.00"), (4, "D", "Two", "41.00"), (5, "E", "3", "50.00"),
    (6, "F", None, None), (7, "G", "One", "0.00"), (8, None, "One", "60.00"),
    (9, "C", "Five", "31.00"), (10, "B", "4", "0.00"),
]


def scenario_rows():
    return [(s, k, "t", "g", r, Decimal(p) if p else None, None) for s, k, r, p in SCENARIO]


def test_scenario_reference_policy(spark):
    cat, outs = run(spark, CATALOGUE_ROWS, scenario_rows(), "reference")
    final = {c[5]: (c[0], c[3], c[4]) for c in cat}
    assert final == {"A": (1, "3", Decimal("10.00")), "B": (2, "5", Decimal("21.00")),
                     "C": (3, "3", Decimal("30.00")), "D": (4, "2", Decimal("41.00")),
                     "E": (5, "8", Decimal("50.00")), "F": (6, "8", None)}
    assert sum(o[1] == "reject" for o in outs) == 6
    assert sum(o[1] == "insert" for o in outs) == 4


def test_scenario_fixed_policy(spark):
    cat, outs = run(spark, CATALOGUE_ROWS, scenario_rows(), "fixed")
    final = {c[5]: (c[0], c[3], c[4]) for c in cat}
    assert final == {"A": (1, "4", Decimal("11.00")), "B": (2, "5", Decimal("21.00")),
                     "C": (3, "5", Decimal("31.00")), "D": (4, "2", Decimal("41.00")),
                     "E": (5, "3", Decimal("50.00")), "F": (6, "8", None)}
    rejects = sorted(o[2] for o in outs if o[1] == "reject")
    assert rejects == ["key_null", "price_not_positive", "price_not_positive"]


def test_second_fixed_load_changes_nothing(spark):
    cat, _ = run(spark, CATALOGUE_ROWS, scenario_rows(), "fixed")
    again, outs = run(spark, cat, scenario_rows(), "fixed")
    assert again == cat
    assert not any(o[1] == "insert" for o in outs)


def test_identical_copies_insert_once(spark):
    rows = [(5, "K", "t", "g", "Two", Decimal("1.00"), None)] * 2
    cat, outs = run(spark, [], rows, "reference")
    assert [o[1] for o in outs] == ["insert", "reject"]  # the copy takes the update path
    cat, outs = run(spark, [], rows, "fixed")
    assert sorted(o[1] for o in outs) == ["insert", "update"] and len(cat) == 1


keys = st.sampled_from(["a", "b", "c", "d", None])
ratings = st.sampled_from(["One", "Six", "Three", "3", "6", "9", "three", None])
prices = st.sampled_from([None, Decimal("0.00"), Decimal("1.50"), Decimal("9.99")])
rows_strategy = st.lists(st.tuples(keys, ratings, prices), min_size=0, max_size=25)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, policy=st.sampled_from(["fixed", "reference"]),
       existing=st.sets(st.sampled_from(["a", "b"])))
def test_matches_row_by_row_model(spark, rows, policy, existing):
    catalogue = [(i + 10, "old", "g", "1", Decimal("5.00"), k) for i, k in enumerate(sorted(existing))]
    recs = [(i * 7, k, f"t{i}", None if i % 3 else "g", r, p, None) for i, (k, r, p) in enumerate(rows)]
    got_cat, got_out = run(spark, catalogue, recs, policy)
    want_cat, want_out = model(catalogue, recs, policy)
    assert got_out == want_out
    assert got_cat == want_cat

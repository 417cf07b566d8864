"""Feed jobs against a plain Python model that handles one row after another."""

import re
import uuid
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from test_upsert import model as merge

from shelfmark.plans import feed
from shelfmark.session import checkpoint_dir

FIELDS = ("title", "genre", "rating", "price", "upc")
T0 = datetime(2025, 6, 1)
# Made-up rows beside the given ones: wide values, a price in other digits, a column without any value.
ODD_ROWS = [
    (1, 7, "x" * 4001, "é" * 38, "Three" * 4, "£100000", "k" * 51, "crawl=odd/a.csv", T0),
    (2, 7, "é" * 4001, "g" * 75, "One", "£99999.994", "wide-1", "crawl=odd/a.csv", T0),
    (3, 7, "  Two \t parts ", None, "Six", "١٢.5", "wide-1", "crawl=odd/a.csv", T0),
    (3, 7, "  Two \t parts ", None, "Six", "١٢.5", "wide-1", "crawl=odd/a.csv", T0),
    (4, 7, "", "g", None, None, " wide-2 ", "crawl=odd/b.csv", T0),
    (5, 6, None, "f", None, None, "wide-1", "crawl=odd/b.csv", T0),
]


def price_of(text):
    try:
        return float(re.sub(r"[^\d.]", "", text))
    except (TypeError, ValueError):
        return None


def clean_text(field, text):
    if text is not None and field == "title":
        text = re.sub(r"[^A-Za-z\d(),.# ]", "", text)
    return None if text is None else re.sub(r"\s+", " ", text).strip()


class Model:
    """Expected rows of every job, from the raw feed and the stored catalogue."""

    def __init__(self, rows, catalogue):
        self.rows, self.stored = rows, catalogue
        counts = defaultdict(Counter)
        for r in rows:
            for f in FIELDS:
                counts[r["source_file"], f].update([r[f]] if r[f] is not None else [])
        self.modes = {k: min(((-n, v) for v, n in c.items()), default=(0, None)) for k, c in counts.items()}
        self.filled = [{**r, **{f: self.modes[r["source_file"], f][1] if r[f] is None else r[f] for f in FIELDS}}
                       for r in rows]
        self.wide, self.records = [], []
        for r in self.filled:
            text = {f: clean_text(f, r[f]) or None for f in FIELDS if f != "price"}
            price, reason = price_of(r["price"]), None
            found = [(r["seq"], f, len(text[f].encode())) for f, most in
                     (("title", 4000), ("genre", 75), ("rating", 15), ("upc", 50)) if text[f] and len(text[f].encode()) > most]
            if price is not None and round(price, 2) >= 100_000:
                found.append((r["seq"], "price", None))
                price = None
            if r["price"] is not None and price_of(r["price"]) is None:
                reason = "price_unparseable"
            elif found:
                reason = "value_too_large"
            self.wide += found
            self.records.append((r["seq"], text["upc"], text["title"], text["genre"], text["rating"],
                                 None if price is None else Decimal(f"{round(price, 2):.2f}"), reason))

    def accepted(self):
        """(row, record) of each row the load accepts."""
        return [(r, c) for r, c in zip(self.rows, self.records)
                if c[6] is None and c[1] is not None and (c[5] is None or c[5] > 0)]

    def column_modes(self):
        return [(file, f, v, -n) for (file, f), (n, v) in self.modes.items()]

    def impute_modes(self):
        return [(r["seq"], r["source_file"], *[r[f] for f in FIELDS]) for r in self.filled]

    def check_widths(self):
        return self.wide

    def cleaning_changes(self):
        out = {(r["source_file"], f): [0, 0, 0] for r in self.rows for f in FIELDS if f != "price"}
        for raw, full in zip(self.rows, self.filled):
            for f in ("title", "genre", "rating", "upc"):
                found, text = out[raw["source_file"], f], clean_text(f, full[f])
                found[0] += raw[f] is None and text is not None
                found[1] += raw[f] is not None and text != raw[f]
                found[2] += raw[f] is not None and text == ""
        return [(*k, *v) for k, v in out.items()]

    def price_changes(self):
        files = defaultdict(dict)
        for r, c in sorted(self.accepted(), key=lambda x: x[0]["seq"]):
            files[c[1]][r["source_file"]] = c[5]  # a file keeps its first place and takes its last price
        return [(ups, file, old, new) for ups, own in files.items()
                for old, (file, new) in zip(own.values(), list(own.items())[1:]) if old != new]

    def new_books(self):
        known, out = {c[5] for c in self.stored}, {}
        for r in self.rows:
            own = out.setdefault(r["source_file"], [r["crawl_id"], 0, 0])
            own[0] = min(own[0], r["crawl_id"])
        for r, c in sorted(self.accepted(), key=lambda x: x[0]["seq"]):
            out[r["source_file"]][1] += 1
            out[r["source_file"]][2] += c[1] not in known
            known.add(c[1])
        return [(k, *v) for k, v in out.items()]

    def catalogue_changes(self):
        before, touched = {c[5]: c for c in self.stored}, {c[1] for _, c in self.accepted()}
        after, _ = merge(self.stored, self.records, "fixed")
        return [(c[5], c[0], "inserted" if c[5] not in before else "untouched" if c[5] not in touched
                 else "rewritten" if before[c[5]][1:5] == c[1:5] else "changed") for c in after]

    def last_errors(self):
        # A repeated row can be inserted first and then fail as an update, so outcomes go by row.
        outcomes = merge(self.stored, self.records, "reference")[1]
        files, out = defaultdict(list), []
        for r, (seq, _, reason) in zip(sorted(self.rows, key=lambda r: r["seq"]), outcomes):
            files[r["source_file"]].append((seq, reason))
        for file, rows in files.items():
            for start in range(0, len(rows), 100):
                batch = [(s, reason) for s, reason in rows[start:start + 100] if reason]
                own = [x for _, x in batch if x in ("key_null", "rating_domain", "price_not_positive")]
                out += [(file, s, start // 100, x, own[-1] if x in own else x) for s, x in batch]
        return out


JOBS = {
    "column_modes": feed.feed_column_modes, "impute_modes": feed.impute_feed_modes, "check_widths": feed.check_widths,
    "cleaning_changes": feed.cleaning_changes_report, "price_changes": feed.price_changes,
    "new_books": feed.new_books_per_crawl, "catalogue_changes": feed.catalogue_changes,
    "last_errors": feed.last_error_per_batch,
}


@pytest.fixture(scope="module")
def case(spark, data_root):
    """A folder with the given and the made-up rows, and the model of both."""
    folder = f"{checkpoint_dir(spark)}/feed-model-{uuid.uuid4().hex[:8]}"
    given = spark.read.parquet(f"{data_root}/sf0.001/book_feed.parquet")
    columns = ["seq", "crawl_id", *FIELDS, "source_file", "arrived_at"]
    # The made-up rows come after all given ones.
    last = given.agg({"seq": "max"}).first()[0]
    odd = spark.createDataFrame([(last + r[0], *r[1:]) for r in ODD_ROWS], given.select(columns).schema)
    given.select(columns).unionByName(odd).write.parquet(f"{folder}/book_feed.parquet")
    catalogue = spark.read.parquet(f"{data_root}/sf0.001/book_catalogue.parquet").select(
        "store_id", "title", "genre", "ratings", "price", "ups")
    catalogue.write.parquet(f"{folder}/book_catalogue.parquet")
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/book_feed.parquet").collect()]
    return folder, Model(rows, [tuple(r) for r in catalogue.collect()])


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_the_model(spark, case, name):
    folder, expected = case
    got, want = Counter(tuple(r) for r in JOBS[name](spark, folder).collect()), Counter(getattr(expected, name)())
    assert want and got == want, (list((got - want).items())[:3], list((want - got).items())[:3])

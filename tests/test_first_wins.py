"""First-wins deduplication on two keys equals the record-by-record rule."""

from hypothesis import given, settings
from hypothesis import strategies as st

from parcelspark.operators.dedup import first_wins


def walk(records):
    ids, names, kept = set(), set(), []
    for seq, i, n in records:
        if i in ids or n in names:
            continue
        ids.add(i)
        names.add(n)
        kept.append(seq)
    return kept


def test_example_chain(spark):
    rows = [(1, 1, "A"), (2, 2, "A"), (3, 2, "B"), (4, 3, "B"), (5, 3, "C")]
    df = spark.createDataFrame([(0, *r) for r in rows], "scan_id long, seq long, permit_id long, permit_name string")
    got = sorted(r["seq"] for r in first_wins(df, ["permit_id", "permit_name"], "seq", ["scan_id"]).collect())
    assert got == [1, 3, 5]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.sampled_from("ABCDEF")), min_size=1, max_size=25), st.integers(0, 2))
def test_matches_record_by_record_walk(spark, pairs, scans):
    records = [(s % (scans + 1), seq, i, n) for seq, (i, n) in enumerate(pairs) for s in [seq]]
    df = spark.createDataFrame(records, "scan_id long, seq long, permit_id long, permit_name string")
    got = sorted((r["scan_id"], r["seq"]) for r in first_wins(df, ["permit_id", "permit_name"], "seq", ["scan_id"]).collect())
    expected = []
    for scan in sorted({r[0] for r in records}):
        expected += [(scan, s) for s in walk([(seq, i, n) for sc, seq, i, n in records if sc == scan])]
    assert got == sorted(expected)

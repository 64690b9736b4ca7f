"""Filter audit against applying every order of the filters row by row, on texts made up for the test."""

from itertools import permutations

from loadscope.llm import filter_audit

DOCS = "doc_id long, source string, text string, failed string"


def applied_in_turn(rows, letters):
    """(part, order, step) -> kept, removed, redundant, unique_fails, shapley, weight of the removed."""
    report = {}
    for part in {p for p, _, _ in rows}:
        mine = [(failed, weight) for p, failed, weight in rows if p == part]
        orders, shapley = ["".join(o) for o in permutations(letters)], dict.fromkeys(letters, 0)
        for order in orders:
            left = mine
            for step, f in enumerate(order, start=1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                shapley[f] += len(gone)
                report[part, order, step] = [len(left), len(gone), sum(f in r[0] for r in mine) - len(gone),
                                             sum(r[0] == f for r in mine), f, sum(r[1] or 0 for r in gone)]
        for order in orders:
            for step, f in enumerate(order, start=1):
                report[part, order, step][4] = shapley[f]
    return report


def test_report_matches_filters_applied_in_turn(spark):
    sets = ["", "A", "B", "C", "AB", "AC", "ABC", "BC"]
    rows = [(part, sets[(i * i + i // 3) % 8], [None, 0, 1, 3][i % 4]) for i in range(60) for part in ("x", None, "")[:1 + i % 3]]
    frame = spark.createDataFrame([(p, sum(1 << "ABC".index(f) for f in s), w) for p, s, w in rows],
                                  "part string, failed int, good int")
    got = filter_audit.audit(frame, "part", "ABC", ["good"]).collect()
    assert len(got) == 3 * 6 * 3
    assert {(r["part"], r["filter_order"], r["step"]): [r["kept"], r["removed"], r["redundant"], r["unique_fails"],
                                                       r["shapley"], r["good_removed"]] for r in got} == applied_in_turn(rows, "ABC")
    assert filter_audit.audit(frame.limit(0), "part", "ABC", ["good"]).count() == 0


def test_quality_failures(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    rows = [(3, "s", clean), (1, "s", clean), (1, "s", clean), (None, None, clean), (5, "s", None), (4, "s", ""),
            (6, "s", "same " * 60), (7, None, clean.upper()), (8, "s", clean + " a|b"), (9, "s", "é " * 90000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], DOCS)
    got = [(r["doc_id"], r["failed"]) for r in filter_audit.quality_failures(docs).collect()]
    assert sorted(got, key=str) == sorted([(3, 16), (1, 0), (1, 0), (None, 0), (5, 17), (4, 1), (6, 2), (7, 4), (8, 8), (9, 1)],
                                          key=str)
    assert filter_audit.quality_failures(docs.limit(0)).count() == 0

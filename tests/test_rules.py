"""The parsing and counting rules on small hand-made cases.

Client ids here are made up (runs of one character); none is real traffic.
"""

from __future__ import annotations

import pytest
from rows import ids, lines_frame

from logsift.functions import EXCLUDE_KEYWORDS, FREQUENCY_KEYWORDS, INCLUDE_KEYWORDS
from logsift.operators import clients, records
from logsift.plans import reports

K, I, E = FREQUENCY_KEYWORDS, INCLUDE_KEYWORDS, EXCLUDE_KEYWORDS

CASES = [
    dict(case="empty input", lines=[], freq=[], kept=[]),
    dict(case="no hit", lines=["x|<A>|maps", "", "junk", None], freq=[], kept=[]),
    dict(case="several records on a line", lines=[" x|<A>|qunar\tx|<B>|elong\fx|<A>|qunar "],
         freq=[("<A>", "qunar", 2), ("<B>", "elong", 1)], kept=[("<A>", 2), ("<B>", 1)]),
    dict(case="a space cuts off the id", lines=["x|<A>|Mobile App|qunar"], freq=[], kept=[]),
    dict(case="vertical tab does not split", lines=["x|<A>|a\u000bqunar"],
         freq=[("<A>", "qunar", 1)], kept=[("<A>", 1)]),
    dict(case="backslash and delimiter runs", lines=["x\\<A>\\qunar", "||x|||<A>|qunar"],
         freq=[("<A>", "qunar", 2)], kept=[("<A>", 2)]),
    dict(case="empty first field", lines=["|<A>|qunar"], freq=[], kept=[]),
    dict(case="invalid ids", lines=["x|<A*31>|qunar", "x|<A*33>|qunar", "x|<A*31>_|qunar",
                                    "x|<A*31>é|qunar", "x|<A>\u2028|qunar"], freq=[], kept=[]),
    dict(case="id case, non-hex ids", lines=["x|<a>|qunar", "x|<A>|ctrip", "x|<Z>|qunar", "x|<9>|qunar"],
         freq=[("<9>", "qunar", 1), ("<A>", "ctrip", 1), ("<Z>", "qunar", 1), ("<a>", "qunar", 1)],
         kept=[("<9>", 1), ("<Z>", 1), ("<a>", 1)]),
    dict(case="malformed", lines=["only", "ctrip||", "junk", "x|<A>|qunar"],
         freq=[("<A>", "qunar", 1)], kept=[("<A>", 1)], malformed=["ctrip||", "only"]),
    dict(case="substring anywhere", lines=["x|<A>|family", "x|<B*30>LY|maps", "belong|<C>"],
         freq=[("<A>", "ly", 1), ("<B*30>LY", "ly", 1), ("<C>", "elong", 1)],
         kept=[("<A>", 1), ("<B*30>LY", 1), ("<C>", 1)]),
    dict(case="literal match", keywords=["a.c", "%"], include=["a.c", "%"], lines=["x|<A>|abc", "x|<B>|a.c"],
         freq=[("<B>", "a.c", 1)], kept=[("<B>", 1)]),
    dict(case="only the record is lower-cased", keywords=["qunar", "Elong"], include=["qunar", "Elong"],
         lines=["x|<A>|QUNAR", "x|<B>|Elong"], freq=[("<A>", "qunar", 1)], kept=[("<A>", 1)]),
    dict(case="dotted capital I lower-cases to two characters", lines=["x|<A>|CTRİP", "x|<B>|ctrip"],
         freq=[("<B>", "ctrip", 1)], kept=[]),
    dict(case="full-width letters are other letters", lines=["x|<A>|ｃｔｒｉｐ|ly"],
         freq=[("<A>", "ly", 1)], kept=[("<A>", 1)]),
    dict(case="empty lists", keywords=[], exclude=[], lines=["x|<A>|qunar|ctrip"], freq=[], kept=[("<A>", 1)]),
    dict(case="keyword listed twice", keywords=["ly", "ly"], include=["ly", "ly"], lines=["x|<A>|ly"],
         freq=[("<A>", "ly", 2)], kept=[("<A>", 1)]),
    dict(case="several hits in one record", lines=["x|<A>|qunar|qunar|tuniu"],
         freq=[("<A>", "qunar", 1), ("<A>", "tuniu", 1)], kept=[("<A>", 1)]),
    dict(case="hit and veto together; veto alone", lines=["x|<A>|qunar|ctrip", "x|<B>|ctrip"],
         freq=[("<A>", "ctrip", 1), ("<A>", "qunar", 1), ("<B>", "ctrip", 1)], kept=[]),
    dict(case="the veto is global", lines=["x|<A>|qunar", "x|<A>|ctrip", "x|<A>|qunar", "x|<A>|qunar", "x|<B>|ly"],
         freq=[("<A>", "ctrip", 1), ("<A>", "qunar", 3), ("<B>", "ly", 1)], kept=[("<B>", 1)]),
    dict(case="repeated rows count each time", lines=["x|<A>|qunar", "x|<A>|qunar"],
         freq=[("<A>", "qunar", 2)], kept=[("<A>", 2)]),
]


def expand(rows):
    return sorted(tuple(ids(v) if isinstance(v, str) else v for v in r) for r in rows)


@pytest.mark.parametrize("case", CASES, ids=[c["case"] for c in CASES])
def test_case(spark, case):
    kws = case.get("keywords", list(K))
    inc, exc = case.get("include", list(I)), case.get("exclude", list(E))
    lines = lines_frame(spark, [ids(x) if x is not None else None for x in case["lines"]])

    freq = clients.keyword_counts(records.keyword_records(lines, kws), kws)
    assert sorted(tuple(r) for r in freq.collect()) == expand(case["freq"])

    summary = clients.summarize_clients(records.keyword_records(lines, [*inc, *exc]), inc, exc)
    kept = clients.keep_qualified_clients(summary)
    assert sorted(tuple(r) for r in kept.collect()) == expand(case["kept"])

    recs = records.extract_client_id(records.explode_records(lines.select("line")))
    bad = records.find_malformed_records(recs, list(K)).select("record")
    assert sorted(r.record for r in bad.collect()) == sorted(case.get("malformed", []))


def test_scoped_veto_by_file(spark):
    first = lines_frame(spark, [ids("x|<A>|qunar"), ids("x|<A>|ctrip")], "c/2024-05-01/a.log")
    second = lines_frame(spark, [ids("x|<A>|qunar"), ids("x|<A>|qunar"), ids("x|<B>|ly")], "c/2024-05-01/b.log")
    recs = records.keyword_records(first.unionByName(second), [*I, *E], keep=("file_name",))
    scoped = clients.scoped_exclusion(recs, I, E, scope=("file_name",)).select("client_id", "n_records")
    assert sorted(tuple(r) for r in scoped.collect()) == [(ids("<A>"), 2), (ids("<B>"), 1)]
    kept = clients.keep_qualified_clients(clients.summarize_clients(recs, I, E))
    assert [tuple(r) for r in kept.collect()] == [(ids("<B>"), 1)]


def test_record_positions_and_hidden_files(spark):
    visible = lines_frame(spark, [" a|b  c|d ", None, "   "], "c/2024-05-01/seg.log")
    hidden = lines_frame(spark, ["x|y"], "c/2024-05-01/_part.log")
    lines = records.visible_lines(visible.unionByName(hidden))
    out = records.explode_records(lines).select("byte_offset", "record_index", "record").collect()
    assert sorted(tuple(r) for r in out) == [(0, 1, "a|b"), (0, 2, "c|d")]


def test_large_counts_do_not_wrap(spark):
    counts = spark.createDataFrame([("a" * 32, "ly", 2147483647), ("a" * 32, "ly", 1)],
                                   "client_id string, keyword string, n_records bigint")
    assert clients.sum_counts(counts).first().n_records == 2147483648


def test_earlier_counts_of_a_folder(spark, scratch):
    # Made-up output of an earlier run: one good line, one broken one.
    good = f"{'a' * 32} \t ctrip\t3"
    lines = spark.createDataFrame([("run", "part-0", good), ("run", "part-0", "broken")], "run_name string, part_file string, line string")
    lines.write.parquet(f"{scratch}/earlier_counts.parquet")
    assert [r.line for r in reports.earlier_counts_quarantine(spark, scratch).collect()] == ["broken"]

"""Published round-1 documents hold every value of the tables they come from, each key once."""

from __future__ import annotations

from fractions import Fraction
from math import floor

from tallyspark import jobs
from tallyspark.plans.results import VENUE_RESULT_COLUMNS

from conftest import data_dir
from helpers import turnout_row, vote_row, write_case

COUNTS = ["registered", "valid_votes", "blank_votes", "null_votes", "cast_votes"]


def rounded(n: int, d: int) -> float:
    return floor(Fraction(n, d) * 10000 + Fraction(1, 2)) / 10000 if d else 0.0


def values_of(df) -> dict[tuple, str | float | None]:
    rows = df.collect()
    found = {(r.document, r.contest, r.key, r.field): r.text if r.text is not None else r.number for r in rows}
    assert len(found) == len(rows)
    return found


def test_documents_hold_the_values_of_their_tables(spark, scratch_dir):
    root = data_dir("sf0.001")
    expected = {}

    def put(document, rows, key, fields):
        for r in sorted(rows, key=lambda r: r["dept"]):
            expected.update({(document, r["contest"], r[key], f): r[f] for f in fields})

    put("results", [r.asDict() for r in jobs.publish_round_results(spark, root).collect()], "venue_id", VENUE_RESULT_COLUMNS[4:])
    winners = {(r.dept, r.contest, r.scope_id): rounded(r.winner_votes, r.valid_votes) for r in jobs.scope_winners(spark, root).where("round = 1").collect()}
    summaries = [
        r.asDict() | {"valid_rate": rounded(r.valid_votes, r.cast_votes), "winner_share": winners.get((r.dept, r.contest, r.scope_id))}
        for r in jobs.scope_summary(spark, root).where("round = 1").collect()
    ]
    put("summaries", summaries, "scope_id", ["name", "winner", "winner_share", *COUNTS, "valid_rate"])
    for r in jobs.party_ranking(spark, root).where("round = 1 and mode = 'share_sum'").collect():
        expected["parties", r.contest, r.party, "rank"] = r["rank"]
    shares = jobs.sparse_shares(spark, root).where("round = 1").collect()
    largest = {}
    for r in shares:
        largest[r.contest, r.level, r.unit_id] = max(r.dept, largest.get((r.contest, r.level, r.unit_id), r.dept))
    for r in shares:
        if r.dept == largest[r.contest, r.level, r.unit_id]:
            expected[f"{r.level}_shares", r.contest, r.unit_id, r.party] = r.share
    for r in jobs.results_as_of(spark, root).where("round = 1").collect():
        expected["as_of", "", "1", "as_of"] = str(r.as_of)[:19]

    out = f"{scratch_dir}/documents"
    assert values_of(jobs.publish_round_results_documents(spark, root, out)) == expected
    assert values_of(jobs.publish_round_results_documents(spark, root, out)) == expected


def test_a_key_of_two_departments_keeps_the_record_of_the_largest(spark, scratch_dir):
    turnout = [turnout_row(1, dept=1, muni_name=None), turnout_row(2, dept=2, registered=7)]
    votes = [vote_row(1, "A", 10, 1, dept=1), vote_row(1, "B", 10, 2, dept=1), vote_row(2, "C", 5, 1, dept=2)]
    root = write_case(spark, f"{scratch_dir}/tables", turnout, votes, [(1, "Uno", None, None, None), (2, "Dos", None, None, None)])
    downloads = "download_id long, round int, dept int, feed_id long, landed_at timestamp_ntz, fecha string, archivo_len long, data_archivo_len long, error string"
    spark.createDataFrame([], downloads).write.parquet(f"{root}/tally_downloads.parquet")
    found = values_of(jobs.publish_round_results_documents(spark, root, f"{scratch_dir}/documents"))
    assert found["results", "gobernador-a", "7.1", "registered"] == 7
    assert {k[3]: v for k, v in found.items() if k[0] == "venue_shares"} == {"C": 1.0}
    assert {k[2]: v for k, v in found.items() if k[0] == "summaries" and k[3] == "winner"} == {"1": "A", "2": "C"}
    assert not [k for k in found if k[0] == "as_of"]

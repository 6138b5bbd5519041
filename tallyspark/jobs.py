"""Jobs: each takes a session and the folder of the election tables and returns one result.

These are the entry points a scheduler or notebook calls. Each reads the
tables lazily, composes the operators and leaves planning to Catalyst and AQE.
Parameters of the map queries default to the values the map pages open with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import venue_id
from tallyspark.operators import clean, comparisons, downloads, geo, history, integrity, placement, ranking, runoff, strongholds, territory, timeline, transfers, turnout, votes
from tallyspark import streaming
from tallyspark.plans import governor, maps, publish, results, tiles
from tallyspark.session import run_dir, stored
from tallyspark.sinks import feed_store
from tallyspark.sinks import parquet as parquet_sink
from tallyspark.sinks import tallies as tally_sink
from tallyspark.sources import sheets
from tallyspark.sources.tables import Tables
from tallyspark.streaming import batches, venues

GOVERNOR = governor.GOVERNOR


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _only(df: DataFrame, keep: dict[str, int | str]) -> DataFrame:
    """Rows with the given values, filtered before anything else so that the scan skips the others."""
    for column, value in keep.items():
        df = df.filter(F.col(column) == value)
    return df


def _tally(t: Tables, **keep: int | str) -> DataFrame:
    """Counted votes of registered contests aggregated once per venue, municipality and party.

    ``keep`` narrows the vote rows read, for example to one contest.

    Most jobs read the tally several times (venues, scopes, rankings), so it is
    written once as Parquet in the session's shared folder and read back: the
    fact rows are scanned and deduplicated once, and the lineage below the
    tally is cut, so a lost executor never forces the fact scan again.
    """
    return stored(t.spark, votes.party_tally(clean.counted_votes(_only(t.votes, keep), t.contests)), "tally")


def _clean(t: Tables, names: Sequence[str] = clean.NAMES, **keep: int | str) -> tuple[DataFrame, DataFrame]:
    """Cleaned turnout with the given name columns, and the party tally."""
    return clean.clean_turnout(_only(t.turnout, keep), t.contests, names), _tally(t, **keep)


def _governor_inputs(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Round-1 governor turnout, the party tally and the geolocated venues.

    The venue table feeds several branches (top-N, folding, hull, extents), so
    it is stored once rather than rebuilt from turnout and points in each.
    """
    tc, vc = _clean(t, round=1, contest=GOVERNOR)
    tg, vg = governor.governor_rows(tc), governor.governor_rows(vc)
    venues = stored(t.spark, governor.attach_coordinates(tg, vg, geo.venue_points(t.venue_layer)), "governor-venues")
    return tg, vg, venues


# Tallies: venues, scopes and rates


def venue_turnout(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    df = turnout.venue_turnout(clean.clean_turnout(t.turnout, t.contests, ["venue_name", "loc_name"]))
    return df.select(*clean.K, "venue_id", "muni_id", "venue_name", "loc_name", *turnout.SUMMED, "polling_tables")


def party_votes(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return votes.party_votes(_tally(t))


def reconcile_valid(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    tc, vc = _clean(t)
    return turnout.reconcile_valid(turnout.venue_turnout(tc), vc)


def attach_scope(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    venues = turnout.venue_turnout(clean.clean_turnout(t.turnout, t.contests, []))
    return turnout.attach_scope(venues, t.contests).select(*clean.K, "venue_id", "scope_level", "scope_id")


def scope_turnout(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    tc, vc = _clean(t, [])
    df = turnout.scope_turnout(turnout.venue_turnout(tc), vc, t.contests)
    return df.select(
        *clean.K, "scope_id", "registered", "valid_votes", "blank_votes", "null_votes", "cast_votes", "valid_rate"
    )


def ballot_rates(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    tc, vc = _clean(t, [])
    return turnout.ballot_rates(turnout.venue_turnout(tc), vc)


def turnout_by_level(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    tc, vc = clean.clean_turnout(t.turnout, t.contests, []), clean.counted_votes(t.votes, t.contests)
    return turnout.turnout_by_level(tc, vc).select(
        *clean.K, "level", "unit_id", "registered", "cast_votes", "valid_votes", "participation"
    )


def sanitize_counts(spark: SparkSession, root: str) -> DataFrame:
    return clean.sanitize_counts(_tables(spark, root).turnout)


# Votes: shares and winners


def vote_shares(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return votes.vote_shares(_tally(t), t.contests)


def sparse_shares(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return votes.sparse_shares(_tally(t), t.contests)


def scope_winners(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return votes.scope_winners(_tally(t), t.contests)


def venue_winners(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return votes.venue_winners(_tally(t))


def winner_share_by_venue(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    df = votes.winner_share_by_venue(_tally(t), t.contests)
    return df.select(*clean.K, "venue_id", "scope_id", "scope_winner", "scope_winner_share")


def party_share(spark: SparkSession, root: str, party: str = "UTVL - ANDINO", contest: str = GOVERNOR) -> DataFrame:
    t = _tables(spark, root)
    return votes.party_share(_tally(t, contest=contest), party, contest)


def canonical_party_votes(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return votes.canonical_party_votes(clean.counted_votes(t.votes))


def party_ranking(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return ranking.party_ranking(_tally(t))


# Published results


def venue_results(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    tc, vc = _clean(t, ["venue_name"])
    df = results.venue_results(tc, vc, geo.venue_points(t.venue_layer), t.contests)
    return df.select(*results.VENUE_RESULT_COLUMNS)


def municipality_dim(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    tc, vc = _clean(t, ["muni_name"])
    return results.municipality_dim(tc, vc, t.contests)


def scope_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    tc, vc = _clean(t, ["muni_name"])
    return results.scope_summary(tc, vc, t.contests, t.departments)


def party_share_table(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return results.party_share_table(_tally(t), t.contests)


def combine_departments(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    tc, vc = _clean(t, ["venue_name"], round=1)
    r = results.venue_results(tc, vc, geo.venue_points(t.venue_layer), t.contests).filter(F.col("round") == 1)
    return results.combine_departments(r)


def carry_coordinates(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    tc, vc = _clean(t, ["venue_name"], round=1, contest=GOVERNOR)
    r1 = results.venue_results(
        governor.governor_rows(tc), governor.governor_rows(vc), geo.venue_points(t.venue_layer), t.contests
    )
    runoff = governor.governor_rows(t.turnout, round_no=2).withColumn("venue_id", venue_id())
    return results.carry_coordinates(runoff, r1)


# Geography


def venue_points(spark: SparkSession, root: str) -> DataFrame:
    return geo.venue_points(_tables(spark, root).venue_layer)


def mappable_venues(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return geo.mappable_venues(t.turnout, t.venue_layer)


def attach_coordinates(spark: SparkSession, root: str) -> DataFrame:
    _, _, venues = _governor_inputs(_tables(spark, root))
    return venues.select("dept", "venue_id", "registered", "valid_reported", "valid_votes", "x", "y")


def hull_centroid(spark: SparkSession, root: str) -> DataFrame:
    _, _, venues = _governor_inputs(_tables(spark, root))
    return geo.hull_centroid(venues.select("dept", "x", "y"))


def bounding_box(spark: SparkSession, root: str) -> DataFrame:
    _, _, venues = _governor_inputs(_tables(spark, root))
    return governor.venue_extent(venues)


def read_geo_features(spark: SparkSession, root: str) -> DataFrame:
    return geo.read_geo_features(_tables(spark, root).muni_layer)


def filter_department(spark: SparkSession, root: str, dept: int = 8) -> DataFrame:
    return geo.filter_department(_tables(spark, root).muni_layer, dept)


# Governor view


def top_parties(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    _, vg, venues = _governor_inputs(t)
    top = governor.governor_top(governor.geolocated_votes(vg, venues), t.departments)
    return top.select("dept", "rank", "party", "votes")


def fold_others(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    _, vg, venues = _governor_inputs(t)
    return governor.fold_others(vg, venues, t.departments)


def ordered_results(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    _, vg, venues = _governor_inputs(t)
    return governor.governor_ordered_results(vg, venues, t.departments)


def compact_venue_results(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    tg, vg, venues = _governor_inputs(t)
    return governor.compact_venue_results(tg, vg, venues, t.departments)


def department_manifest(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    _, vg, venues = _governor_inputs(t)
    return governor.department_manifest(vg, venues, t.departments)


def governor_page_results(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    vg = governor.governor_rows(_tally(t, round=1, contest=GOVERNOR))
    return governor.governor_page_results(vg, geo.venue_points(t.venue_layer), t.departments, t.party_registry)


def attach_party_metadata(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return governor.attach_party_metadata(governor.governor_rows(t.votes), t.party_registry)


# Downloads and freshness


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    return downloads.decode_payloads(_tables(spark, root).downloads)


def refresh_tally_snapshots(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replaces the stored tallies of feeds whose current download changed, and lists every feed's current download."""
    t = _tables(spark, root)
    feed_store.refresh(spark, _out(spark, "feed-tallies", store), t.downloads, t.sheet_rows, t.contests)
    return downloads.refresh_tally_snapshots(t.downloads)


def refresh_stored_tallies(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The vote rows stored after a refresh: those of each feed's current download."""
    t = _tables(spark, root)
    base = _out(spark, "feed-tallies", store)
    feed_store.refresh(spark, base, t.downloads, t.sheet_rows, t.contests)
    votes_now = feed_store.stored_table(spark, base)
    return votes_now.select("round", "dept", "feed_id", "download_id", "contest", "table_id", "party", "votes")


def results_as_of(spark: SparkSession, root: str) -> DataFrame:
    return downloads.results_as_of(downloads.refresh_tally_snapshots(_tables(spark, root).downloads))


def _download_votes(t: Tables, sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The vote rows of all good downloads, parsed once, and those downloads."""
    good = stored(t.spark, downloads.good_downloads(t.downloads), "good-downloads")
    return stored(t.spark, sheets.ingest_tally_sheets(sheet_rows, good, t.contests)["votes"], "download-votes"), good


def _governor_sheets(t: Tables) -> DataFrame:
    """The sheets of the governor contest."""
    titles = [r.sheet_title for r in t.contests.where(F.col("slug") == GOVERNOR).select("sheet_title").collect()]
    return t.sheet_rows.where(F.col("sheet").isin(titles))


def count_timeline(spark: SparkSession, root: str) -> DataFrame:
    """How the governor count of each department moved with every download."""
    t = _tables(spark, root)
    counted, good = _download_votes(t, _governor_sheets(t))
    return timeline.count_timeline(counted.where(F.col("contest") == GOVERNOR), good)


def project_final_count(spark: SparkSession, root: str) -> DataFrame:
    """Each department's expected final governor result at every moment of the count."""
    t = _tables(spark, root)
    good = stored(spark, downloads.good_downloads(t.downloads), "good-downloads")
    rows = _governor_sheets(t).join(good.select("download_id"), "download_id", "left_semi")
    parsed = stored(spark, sheets.parse_sheets(rows, t.contests), "parsed-sheets")
    counted = stored(spark, sheets.ingest_tally_sheets(rows, good, t.contests, parsed=parsed)["votes"], "download-votes")
    town = F.concat("prov", F.lit("."), "sec").alias("muni_id")
    registered = F.greatest(F.coalesce("registered", F.lit(0)), F.lit(0)).alias("registered")
    places = sheets.turnout_fields(parsed).select("download_id", "table_id", town, registered)
    expected = clean.distinct_turnout(t.turnout.where(F.col("contest") == GOVERNOR), ["prov", "sec", "registered"])
    return timeline.project_final_count(counted, places, good, expected.select("round", "dept", "table_id", town, registered))


def download_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Polling tables that a newer download of a feed added, withdrew or changed."""
    t = _tables(spark, root)
    return timeline.download_revisions(*_download_votes(t, t.sheet_rows))


# Workbook sheets


def split_header_blocks(spark: SparkSession, root: str) -> DataFrame:
    return sheets.split_header_blocks(_tables(spark, root).sheet_rows)


def split_turnout_votes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fixed-schema turnout rows of every sheet; the party cells are written as a long vote table."""
    t = _tables(spark, root)
    turnout_rows, vote_rows = sheets.split_turnout_votes(t.sheet_rows, t.contests)
    parquet_sink.write_table(
        vote_rows.select("download_id", "contest", "table_id", "party", "votes"), f"{_out(spark, 'sheet-votes', out)}"
    )
    return turnout_rows.select("download_id", "contest", *[name for name, _, _ in sheets.TURNOUT_FIELDS])


def ingest_tally_sheets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parses good downloads' sheets and writes turnout, votes, quarantine and as-of tables.

    The parsed rows are stored once, so the several writers read them instead of
    parsing the sheets again.
    """
    t = _tables(spark, root)
    base = _out(spark, "ingest", out)
    good = stored(spark, downloads.good_downloads(t.downloads), "good-downloads")
    rows = t.sheet_rows.join(good.select("download_id"), "download_id", "left_semi")
    parsed_rows = stored(spark, sheets.parse_sheets(rows, t.contests), "parsed-sheets")
    parsed = sheets.ingest_tally_sheets(rows, good, t.contests, parsed=parsed_rows)
    by_file = ["round", "dept", "contest"]
    parquet_sink.write_partitions(parsed["turnout"], f"{base}/participacion", by_file, ["CodigoMesa"])
    parquet_sink.write_partitions(parsed["votes"], f"{base}/validos", by_file, ["table_id"])
    parquet_sink.write_table(parsed["quarantine"], f"{base}/cuarentena")
    parquet_sink.write_table(good.select("download_id", "round", "dept", "feed_id", "as_of"), f"{base}/descargas")
    votes_back = spark.read.parquet(f"{base}/validos")
    return votes_back.select("download_id", "round", "dept", "contest", "table_id", "party", "votes")


# Past results


def flatten_catalog(spark: SparkSession, root: str) -> DataFrame:
    return history.flatten_catalog(_tables(spark, root).catalog)


def filter_catalog(spark: SparkSession, root: str, category: int = 1) -> DataFrame:
    return history.filter_catalog(history.flatten_catalog(_tables(spark, root).catalog), category)


def catalog_counts(spark: SparkSession, root: str) -> DataFrame:
    return history.catalog_counts(history.flatten_catalog(_tables(spark, root).catalog))


def read_historical(spark: SparkSession, root: str) -> DataFrame:
    return history.read_historical(_tables(spark, root).history_lines)


def unpivot_options(spark: SparkSession, root: str) -> DataFrame:
    df = history.unpivot_options(_tables(spark, root).history_lines)
    return df.select("file_id", "line_no", "option", "votes", "dept_code", "muni_code")


def history_winners(spark: SparkSession, root: str) -> DataFrame:
    return history.history_winners(history.unpivot_options(_tables(spark, root).history_lines))


# Runoff


def _governor_tables(t: Tables, round_no: int = 1) -> tuple[DataFrame, DataFrame]:
    """One round's governor turnout and votes, once per polling table and ballot column."""
    tg = clean.distinct_turnout(governor.governor_rows(t.turnout, round_no))
    vg = clean.distinct_votes(governor.governor_rows(t.votes, round_no)).filter(F.col("votes") >= 0)
    return tg, vg


def reallocate_runoff(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    tg = clean.distinct_turnout(governor.governor_rows(t.turnout), clean.REPORTED)
    vg = clean.distinct_votes(governor.governor_rows(t.votes), ["party", "votes"]).filter(F.col("votes") >= 0)
    return runoff.reallocation_rows(runoff.reallocate_runoff(tg, vg, t.departments))


def mock_runoff_tallies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stand-in round-2 tallies: writes turnout and wide vote files and a report of missing finalists."""
    t = _tables(spark, root)
    tg, vg = _governor_tables(t)
    split = runoff.reallocate_runoff(tg, vg, t.departments)
    base = _out(spark, "mock-runoff", out)
    written = runoff.write_mock_runoff(split, tg, t.departments, base)
    parquet_sink.write_table(written, f"{base}/archivos")
    missing = runoff.absent_finalists(t.departments, governor.governor_rows(t.votes))
    parquet_sink.write_table(missing, f"{base}/finalistas_ausentes")
    return split


def missing_finalists(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    raw = governor.governor_rows(t.votes)
    reg_turnout = clean.registered_only(t.turnout, t.contests)
    reg_votes = clean.registered_only(t.votes, t.contests)
    return runoff.missing_finalists(t.departments, raw, reg_turnout, reg_votes)


def runoff_swing(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    tc, tally = _clean(t, [], contest=GOVERNOR)
    gov_t = tc.filter(F.col("contest") == GOVERNOR)
    gov_v = tally.filter(F.col("contest") == GOVERNOR)
    return runoff.runoff_swing(gov_t, gov_v, t.departments)


def runoff_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Where each party's first-round governor voters went in the runoff."""
    t = _tables(spark, root)
    return transfers.runoff_transfers(clean.counted_votes(_only(t.votes, {"contest": GOVERNOR})), t.departments)


# Checks


def read_tallies(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    tt = clean.distinct_turnout(clean.registered_only(t.turnout, t.contests), [])
    vv = clean.distinct_votes(clean.registered_only(t.votes, t.contests), ["party", "votes"])
    return integrity.read_tallies(tt, vv)


def tally_integrity_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Broken consistency rules per polling table; written by round and department, with a quarantine."""
    t = _tables(spark, root)
    base = _out(spark, "integrity", out)
    report = integrity.tally_integrity_report(t.turnout, t.votes)
    parquet_sink.write_partitions(report, f"{base}/reporte", ["round", "dept"], ["contest", "table_id"])
    stored = spark.read.parquet(f"{base}/reporte")
    missing = stored.filter(F.col("rule") == "missing_turnout").select(*clean.K, "table_id")
    quarantined = t.votes.join(missing, [*clean.K, "table_id"], "left_semi")
    parquet_sink.write_table(clean.distinct_votes(quarantined), f"{base}/cuarentena")
    return stored.select(*clean.K, "table_id", "rule", "detail")


def published_tally_check(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Polling tables whose published votes agree with their workbooks, differ or are missing on one side."""
    t = _tables(spark, root)
    published = clean.distinct_votes(t.votes.where("votes >= 0"), ["party", "votes"])
    workbook = refresh_stored_tallies(spark, root, store).where("votes >= 0").select(*clean.TURNOUT_KEY, "party", "votes")
    return integrity.published_tally_check(published, clean.dealt_out(workbook, *clean.TURNOUT_KEY))


# Keys, names and selectors


def admin_keys(spark: SparkSession, root: str) -> DataFrame:
    return territory.admin_keys(_tables(spark, root).turnout)


def partition_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return territory.partition_labels(t.turnout, t.departments, t.contests)


def attach_admin_names(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return territory.attach_admin_names(t.muni_layer, t.turnout, t.departments)


def admin_options(spark: SparkSession, root: str, dept: int = 8) -> DataFrame:
    t = _tables(spark, root)
    tc, tally = _clean(t, ["muni_name"])
    return territory.admin_options(results.municipality_dim(tc, tally, t.contests), dept)


def prune_party_tables(spark: SparkSession, root: str, dept: int = 8) -> DataFrame:
    t = _tables(spark, root)
    tc, tally = _clean(t, [], dept=dept)
    return territory.prune_party_tables(votes.sparse_shares(tally, t.contests), tc, dept)


def active_parties(spark: SparkSession, root: str, dept: int = 8, contest: str = GOVERNOR) -> DataFrame:
    t = _tables(spark, root)
    tc, tally = _clean(t, [], contest=contest)
    pruned = territory.prune_party_tables(votes.sparse_shares(tally, t.contests), tc, dept)
    return territory.active_parties(pruned, ranking.party_ranking(tally), contest)


# Map roll-ups from published venue results and shares


def _published(t: Tables, **keep: int | str) -> tuple[DataFrame, DataFrame]:
    """Round-1 venue results and the rounded venue shares the map pages read."""
    tc, tally = _clean(t, ["venue_name"], round=1, **keep)
    r1 = results.venue_results(tc, tally, geo.venue_points(t.venue_layer), t.contests).filter(F.col("round") == 1)
    shares = votes.sparse_shares(tally, t.contests).filter((F.col("round") == 1) & (F.col("level") == "venue"))
    return r1, shares


def territory_rollup(spark: SparkSession, root: str) -> DataFrame:
    r1, shares = _published(_tables(spark, root))
    return territory.territory_rollup(r1, shares)


def territory_breakdown(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    r1, shares = _published(t)
    return territory.territory_breakdown(r1, shares, t.contests)


def weighted_scope_winner(spark: SparkSession, root: str, level: str = "municipality") -> DataFrame:
    r1, shares = _published(_tables(spark, root))
    return territory.weighted_scope_winner(r1, shares, level)


def ranked_breakdown(spark: SparkSession, root: str) -> DataFrame:
    r1, shares = _published(_tables(spark, root))
    return ranking.ranked_breakdown(r1, shares)


def filter_drilldown(
    spark: SparkSession, root: str, dept: int = 8, level: str = "province", prov: int | None = None, muni: str | None = None
) -> DataFrame:
    t = _tables(spark, root)
    r1, shares = _published(t, contest=GOVERNOR)
    gov = r1.filter(F.col("contest") == GOVERNOR)
    rollup = territory.territory_rollup(gov, shares)
    return territory.filter_drilldown(rollup, t.muni_layer, dept, level, prov, muni)


# Publications and stores. Each writes into ``out``, or into a new folder under
# the session's shared folder when ``out`` is not given.


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    return out or run_dir(spark, name)


def publish_round_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    tc, tally = _clean(t, round=1)
    pub = publish.publish_round_results(
        spark,
        _out(spark, "round-results", out),
        tc,
        tally,
        geo.venue_points(t.venue_layer),
        t.contests,
        t.departments,
        t.downloads,
    )
    return pub.rows


def publish_round_results_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publishes round 1 and returns every value that its documents hold."""
    base = _out(spark, "round-results", out)
    publish_round_results(spark, root, base)
    return publish.published_values(spark, base)


def publish_map_tiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publishes round-1 venue results as map tiles and lists the tiles."""
    t = _tables(spark, root)
    tc, tally = _clean(t, ["venue_name"], round=1)
    venues = results.venue_results(tc, tally, geo.venue_points(t.venue_layer), t.contests)
    return tiles.publish_map_tiles(spark, _out(spark, "map-tiles", out), venues.select(*results.VENUE_RESULT_COLUMNS))


def publish_governor_view(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    tc, tally = _clean(t, round=1, contest=GOVERNOR)
    pub = publish.publish_governor_view(
        spark,
        _out(spark, "governor-view", out),
        governor.governor_rows(tc),
        governor.governor_rows(tally),
        geo.venue_points(t.venue_layer),
        t.departments,
    )
    return pub.rows


def publish_runoff_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    tc, tally = _clean(t, round=2, contest=GOVERNOR)
    pub = publish.publish_runoff_results(
        spark,
        _out(spark, "runoff-results", out),
        tc,
        tally,
        geo.venue_points(t.venue_layer),
        t.contests,
        t.departments,
        t.downloads,
    )
    return pub.rows


def write_keyed_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publishes round-1 venue results per contest and governor documents per department; lists the documents."""
    t = _tables(spark, root)
    base = _out(spark, "keyed-json", out)
    tc, tally = _clean(t, round=1)
    points = geo.venue_points(t.venue_layer)
    first = publish.publish_round_results(spark, f"{base}/round1", tc, tally, points, t.contests, t.departments, t.downloads)
    view = publish.publish_governor_view(
        spark, f"{base}/governor", governor.governor_rows(tc), governor.governor_rows(tally), points, t.departments
    )
    doc = F.regexp_extract(F.input_file_name(), r"/((contest|dept)=[^/]+)/[^/]+$", 1)
    listed = [
        spark.read.text(folder).select(F.lit(name).alias("publication"), doc.alias("document"))
        for name, folder in (("round1", f"{first.path}/resultados"), ("governor", f"{view.path}/departamentos"))
    ]
    written = listed[0].unionByName(listed[1])
    return written.groupBy("publication", "document").agg(F.count(F.lit(1)).alias("keys"))


def write_tallies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    return tally_sink.write_tallies(t.turnout, t.votes, t.departments, _out(spark, "tallies", out))


def load_geo_layers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    base = _out(spark, "geo-layers", out)
    points = geo.layer_points(t.venue_layer)
    parquet_sink.write_table(points, f"{base}/recintos")
    parquet_sink.write_table(geo.read_geo_features(t.muni_layer), f"{base}/municipios")
    return spark.read.parquet(f"{base}/recintos")


def load_past_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    base = _out(spark, "past-results", out)
    flat = history.flatten_catalog(t.catalog)
    parquet_sink.write_table(flat, f"{base}/catalogo")
    parquet_sink.write_table(history.read_historical(t.history_lines), f"{base}/archivos")
    long = history.past_results(t.history_lines, flat)
    parquet_sink.write_partitions(long, f"{base}/resultados", ["year", "subprocess"], ["file_id", "line_no"])
    return spark.read.parquet(f"{base}/resultados").select(
        "file_id", "line_no", "option", "votes", "dept_code", "muni_code", "year", "subprocess"
    )


def write_parquet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    base = _out(spark, "past-results-store", out)
    long = history.past_results(t.history_lines, history.flatten_catalog(t.catalog))
    parquet_sink.write_partitions(long, base, ["year", "subprocess"], ["file_id", "line_no"])
    return history.partition_report(spark.read.parquet(base))


# Streams over the landed tables


def stream_tally_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    refresh_store = streaming.RefreshStore(_out(spark, "tally-refresh", store))
    envelopes, glob = t.landing("tally_downloads")
    return streaming.stream_tally_refresh(spark, envelopes, t.downloads.schema, t.sheet_rows, t.contests, refresh_store, glob=glob)


def stream_tally_refresh_batches(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Lands the envelopes day by day and logs which downloads became current with each day."""
    t = _tables(spark, root)
    base = _out(spark, "daily-refresh", store)
    batches.land_by_day(t.downloads, f"{base}/landing")
    return batches.stream_refresh_batches(spark, f"{base}/landing", t.downloads, base)


def stream_live_turnout(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    refresh_store = streaming.RefreshStore(_out(spark, "live-turnout", store))
    (envelopes, envelope_glob), (sheet_folder, sheet_glob) = t.landing("tally_downloads"), t.landing("sheet_rows")
    return streaming.stream_live_turnout(
        spark,
        envelopes,
        t.downloads.schema,
        sheet_folder,
        t.sheet_rows.schema,
        t.contests,
        refresh_store,
        downloads_glob=envelope_glob,
        sheets_glob=sheet_glob,
    )


def maintain_venue_results(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Brings stored venue results up to date with the envelopes and workbooks that landed."""
    t = _tables(spark, root)
    (envelopes, envelope_glob), (sheet_folder, sheet_glob) = t.landing("tally_downloads"), t.landing("sheet_rows")
    return venues.maintain_venue_results(
        spark,
        envelopes,
        t.downloads.schema,
        sheet_folder,
        t.sheet_rows.schema,
        geo.venue_points(t.venue_layer),
        t.contests,
        streaming.RefreshStore(_out(spark, "live-venues", store)),
        envelope_glob=envelope_glob,
        sheet_glob=sheet_glob,
    )


# Map page views


def _map_inputs(t: Tables, contest: str):
    tc, tally = _clean(t, ["venue_name", "muni_name", "prov_name"], round=1, contest=contest)
    r1 = results.venue_results(tc, tally, geo.venue_points(t.venue_layer), t.contests).filter(F.col("round") == 1)
    shares = votes.sparse_shares(tally, t.contests).filter(F.col("round") == 1)
    return tc, tally, r1, shares


def venue_features(
    spark: SparkSession, root: str, dept: int = 8, contest: str = GOVERNOR, view: str = "municipality"
) -> DataFrame:
    t = _tables(spark, root)
    tc, tally, r1, shares = _map_inputs(t, contest)
    return maps.venue_features(
        r1,
        maps.municipality_names(tc, t.departments, dept),
        shares.filter(F.col("level") == "venue"),
        votes.venue_winners(tally),
        votes.scope_winners(tally, t.contests),
        t.contests,
        dept,
        contest,
        view,
    )


def territory_features(
    spark: SparkSession, root: str, dept: int = 8, contest: str = GOVERNOR, view: str = "municipality"
) -> DataFrame:
    t = _tables(spark, root)
    tc, tally, r1, shares = _map_inputs(t, contest)
    rollup = territory.territory_rollup(r1, shares.filter(F.col("level") == "venue"))
    breakdown = territory.territory_breakdown(r1, shares, t.contests)
    names = territory.attach_admin_names(t.muni_layer, t.turnout, t.departments)
    summaries = results.scope_summary(tc, tally, t.contests, t.departments)
    return maps.territory_features(t.muni_layer, names, summaries, shares, rollup, breakdown, t.contests, dept, contest, view)


def map_department_view(
    spark: SparkSession,
    root: str,
    dept: int = 8,
    contest: str = GOVERNOR,
    view: str = "municipality",
    prov: int | None = None,
    muni: str | None = None,
) -> DataFrame:
    return maps.department_view(
        venue_features(spark, root, dept, contest, view), territory_features(spark, root, dept, contest, view), prov, muni
    )


# Reference SQL (DuckDB) of the default drill-down: province view of department 8, governor contest.
FILTER_DRILLDOWN_SQL = f"""
SELECT p.feature_id, p.muni_id, substr(p.muni_id, 1, 3) AS unit_id, r.valid_votes, r.registered, r.winner
FROM (SELECT feature_id, ltrim(trim(c_ut), '0') AS muni_id FROM muni_layer
      WHERE coalesce(trim(departamento) = '8', false) OR coalesce(starts_with(ltrim(trim(c_ut), '0'), '8'), false)) p
LEFT JOIN ({results.PUBLISHED_SQL + territory.TERRITORY_ROLLUP_SQL}) r
  ON r.dept = 8 AND r.contest = 'gobernador-a' AND r.level = 'province' AND r.unit_id = substr(p.muni_id, 1, 3)
"""


# Comparisons


def split_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Governor and mayor shares of each party per municipality, and how many voters must have split their vote."""
    t = _tables(spark, root)
    return comparisons.split_tickets(clean.counted_votes(t.votes.where(F.col("contest").isin(comparisons.GOVERNOR, comparisons.MAYOR))))


def unusual_tables(spark: SparkSession, root: str) -> DataFrame:
    """Polling tables that voted unlike the rest of their venue."""
    t = _tables(spark, root)
    return comparisons.unusual_tables(clean.counted_votes(t.votes, t.contests))


def venue_territory_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each mapped venue lies in the municipality that its tallies name."""
    t = _tables(spark, root)
    return placement.venue_territory_check(t.turnout, geo.venue_points(t.venue_layer), t.muni_layer)


def past_election_swing(spark: SparkSession, root: str) -> DataFrame:
    """How far each party gained or lost in every municipality since each earlier election to the same office."""
    t = _tables(spark, root)
    past = history.past_results(t.history_lines, history.flatten_catalog(t.catalog))
    return comparisons.past_election_swing(past, clean.counted_votes(_only(t.votes, {"round": 1}), t.contests), t.contests)


def party_strongholds(spark: SparkSession, root: str, near_km: float = strongholds.NEAR_KM) -> DataFrame:
    """Groups of neighbouring venues where the same party won the governor vote."""
    t = _tables(spark, root)
    winners = votes.venue_winners(_tally(t, round=1, contest=GOVERNOR)).where(F.col("contest") == GOVERNOR)
    return strongholds.party_strongholds(spark, winners, geo.venue_points(t.venue_layer), near_km)

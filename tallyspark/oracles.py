"""Reference SQL per query, for checking the Spark jobs against DuckDB.

Each statement reads the election tables registered as views under their own
names. The statements live beside the code that computes each query; this
module only names them.
"""

from __future__ import annotations

from tallyspark.operators.clean import CLEAN_TALLIES_SQL, SANITIZE_COUNTS_SQL
from tallyspark.operators.history import (
    LOAD_PAST_RESULTS_SQL,
    WRITE_PARQUET_SQL,
    CATALOG_COUNTS_SQL,
    FILTER_CATALOG_SQL,
    FLATTEN_CATALOG_SQL,
    HISTORY_WINNERS_SQL,
    READ_HISTORICAL_SQL,
    UNPIVOT_OPTIONS_SQL,
)
from tallyspark.operators.integrity import PUBLISHED_TALLY_CHECK_SQL, READ_TALLIES_SQL, TALLY_INTEGRITY_REPORT_SQL
from tallyspark.operators.downloads import (
    DECODE_PAYLOADS_SQL,
    REFRESH_TALLY_SNAPSHOTS_SQL,
    RESULTS_AS_OF_SQL,
    STREAM_TALLY_REFRESH_SQL,
)
from tallyspark.operators.geo import LOAD_GEO_LAYERS_SQL, MAPPABLE_VENUES_SQL, VENUE_POINTS_SQL
from tallyspark.operators.comparisons import PAST_ELECTION_SWING_SQL, SPLIT_TICKETS_SQL
from tallyspark.operators.strongholds import PARTY_STRONGHOLDS_SQL
from tallyspark.operators.turnout import (
    ATTACH_SCOPE_SQL,
    BALLOT_RATES_SQL,
    RECONCILE_VALID_SQL,
    SCOPE_TURNOUT_SQL,
    TURNOUT_BY_LEVEL_SQL,
    VENUE_TURNOUT_SQL,
)
from tallyspark.operators.votes import (
    CANONICAL_PARTY_VOTES_SQL,
    PARTY_VOTES_SQL,
    SCOPE_WINNERS_SQL,
    SHARES_CTE_SQL,
    SPARSE_SHARES_SQL,
    VENUE_WINNERS_SQL,
    VOTE_SHARES_SQL,
    WINNER_SHARE_BY_VENUE_SQL,
)
from tallyspark.sinks.tallies import WRITE_TALLIES_SQL
from tallyspark.sources.sheets import INGEST_TALLY_SHEETS_SQL, SPLIT_HEADER_BLOCKS_SQL, SPLIT_TURNOUT_VOTES_SQL
from tallyspark.plans.governor import (
    ATTACH_COORDINATES_SQL,
    ATTACH_PARTY_METADATA_SQL,
    BOUNDING_BOX_SQL,
    COMPACT_VENUE_RESULTS_SQL,
    FOLD_OTHERS_SQL,
    GOVERNOR_PAGE_RESULTS_SQL,
    ORDERED_RESULTS_SQL,
    TOP_PARTIES_SQL,
)
from tallyspark.plans.results import (
    CARRY_COORDINATES_SQL,
    COMBINE_DEPARTMENTS_SQL,
    MUNICIPALITY_DIM_SQL,
    PARTY_RANKING_SQL,
    PARTY_SHARE_SQL,
    PARTY_SHARE_TABLE_SQL,
    PUBLISH_ROUND_RESULTS_SQL,
    PUBLISHED_SQL,
    PUBLISH_RUNOFF_RESULTS_SQL,
    SCOPE_SUMMARY_SQL,
    VENUE_RESULTS_SQL,
    WITH_VENUE_RESULTS_SQL,
)

PUBLISHED = PUBLISHED_SQL

from tallyspark.plans.tiles import PUBLISH_MAP_TILES_SQL
from tallyspark.jobs import FILTER_DRILLDOWN_SQL
from tallyspark.streaming.batches import STREAM_TALLY_REFRESH_BATCHES_SQL
from tallyspark.streaming.refresh import STREAM_LIVE_TURNOUT_SQL

ORACLE_SQL: dict[str, str] = {
    "venue_turnout": CLEAN_TALLIES_SQL + VENUE_TURNOUT_SQL,
    "reconcile_valid": CLEAN_TALLIES_SQL + RECONCILE_VALID_SQL,
    "attach_scope": CLEAN_TALLIES_SQL + ATTACH_SCOPE_SQL,
    "scope_turnout": CLEAN_TALLIES_SQL + SCOPE_TURNOUT_SQL,
    "ballot_rates": CLEAN_TALLIES_SQL + BALLOT_RATES_SQL,
    "turnout_by_level": CLEAN_TALLIES_SQL + TURNOUT_BY_LEVEL_SQL,
    "party_votes": CLEAN_TALLIES_SQL + PARTY_VOTES_SQL,
    "vote_shares": CLEAN_TALLIES_SQL + VOTE_SHARES_SQL,
    "sparse_shares": CLEAN_TALLIES_SQL + SPARSE_SHARES_SQL,
    "scope_winners": CLEAN_TALLIES_SQL + SCOPE_WINNERS_SQL,
    "venue_winners": CLEAN_TALLIES_SQL + VENUE_WINNERS_SQL,
    "winner_share_by_venue": CLEAN_TALLIES_SQL + WINNER_SHARE_BY_VENUE_SQL,
    "canonical_party_votes": CLEAN_TALLIES_SQL + CANONICAL_PARTY_VOTES_SQL,
    "venue_results": CLEAN_TALLIES_SQL + VENUE_RESULTS_SQL,
    "municipality_dim": CLEAN_TALLIES_SQL + MUNICIPALITY_DIM_SQL,
    "venue_points": VENUE_POINTS_SQL,
    "mappable_venues": MAPPABLE_VENUES_SQL,
    "decode_payloads": DECODE_PAYLOADS_SQL,
    "refresh_tally_snapshots": REFRESH_TALLY_SNAPSHOTS_SQL,
    "top_parties": CLEAN_TALLIES_SQL + TOP_PARTIES_SQL,
    "fold_others": CLEAN_TALLIES_SQL + FOLD_OTHERS_SQL,
    "ordered_results": CLEAN_TALLIES_SQL + ORDERED_RESULTS_SQL,
    "attach_coordinates": CLEAN_TALLIES_SQL + ATTACH_COORDINATES_SQL,
    "bounding_box": CLEAN_TALLIES_SQL + BOUNDING_BOX_SQL,
    "compact_venue_results": CLEAN_TALLIES_SQL + COMPACT_VENUE_RESULTS_SQL,
    "publish_governor_view": CLEAN_TALLIES_SQL + COMPACT_VENUE_RESULTS_SQL,
    "governor_page_results": CLEAN_TALLIES_SQL + GOVERNOR_PAGE_RESULTS_SQL,
    "attach_party_metadata": ATTACH_PARTY_METADATA_SQL,
    "read_tallies": READ_TALLIES_SQL,
    "tally_integrity_report": TALLY_INTEGRITY_REPORT_SQL,
    "sanitize_counts": SANITIZE_COUNTS_SQL,
    "flatten_catalog": FLATTEN_CATALOG_SQL,
    "filter_catalog": FILTER_CATALOG_SQL,
    "catalog_counts": CATALOG_COUNTS_SQL,
    "read_historical": READ_HISTORICAL_SQL,
    "unpivot_options": UNPIVOT_OPTIONS_SQL,
    "history_winners": HISTORY_WINNERS_SQL,
    "results_as_of": RESULTS_AS_OF_SQL,
    "stream_tally_refresh": STREAM_TALLY_REFRESH_SQL,
    "scope_summary": CLEAN_TALLIES_SQL + SCOPE_SUMMARY_SQL,
    "party_ranking": CLEAN_TALLIES_SQL + PARTY_RANKING_SQL,
    "party_share_table": CLEAN_TALLIES_SQL + PARTY_SHARE_TABLE_SQL,
    "combine_departments": CLEAN_TALLIES_SQL + COMBINE_DEPARTMENTS_SQL,
    "carry_coordinates": CLEAN_TALLIES_SQL + CARRY_COORDINATES_SQL,
    "publish_round_results": CLEAN_TALLIES_SQL + PUBLISH_ROUND_RESULTS_SQL,
    "publish_runoff_results": CLEAN_TALLIES_SQL + PUBLISH_RUNOFF_RESULTS_SQL,
    "party_share": CLEAN_TALLIES_SQL + PARTY_SHARE_SQL,
    "load_geo_layers": LOAD_GEO_LAYERS_SQL,
    "split_header_blocks": SPLIT_HEADER_BLOCKS_SQL,
    "split_turnout_votes": SPLIT_TURNOUT_VOTES_SQL,
    "ingest_tally_sheets": INGEST_TALLY_SHEETS_SQL,
    "write_tallies": WRITE_TALLIES_SQL,
    "load_past_results": LOAD_PAST_RESULTS_SQL,
    "write_parquet": WRITE_PARQUET_SQL,
    "filter_drilldown": FILTER_DRILLDOWN_SQL,
    "stream_live_turnout": STREAM_LIVE_TURNOUT_SQL,
    "stream_tally_refresh_batches": STREAM_TALLY_REFRESH_BATCHES_SQL,
    "split_tickets": CLEAN_TALLIES_SQL + SPLIT_TICKETS_SQL,
    "party_strongholds": PARTY_STRONGHOLDS_SQL,
    "past_election_swing": PAST_ELECTION_SWING_SQL,
    "published_tally_check": PUBLISHED_TALLY_CHECK_SQL,
    "publish_map_tiles": CLEAN_TALLIES_SQL + PUBLISH_MAP_TILES_SQL,
}

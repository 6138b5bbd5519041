"""Where first-round voters went in the runoff, estimated from how venues voted in both rounds.

Within a department, the first finalist's share of a venue's runoff votes is
explained by the shares that the parties had there in round 1. Spark reduces the
venues to sums of products of pairs of parties; the bounded least squares then
work on those sums, whose number depends on the ballot and not on the venues.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import party_key
from tallyspark.operators.runoff import finalists

TRANSFERS = "dept int, party string, round1_votes long, to_first double, fit double"

# The fit runs in Python tasks; ship this module by value to the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def plain_label(c: str) -> F.Column:
    """A party label without accents, case and white space: ``Más  Ya`` and ``MAS YA`` give ``MASYA``."""
    return F.regexp_replace(party_key(c), " ", "")


def venue_shares(votes: DataFrame, departments: DataFrame) -> DataFrame:
    """Per venue with votes in both rounds: its parties' round-1 shares, the first finalist's runoff share and the runoff votes.

    ``votes`` are counted governor votes of both rounds. ``shares`` lists the
    parties with round-1 votes in order of their labels.
    """
    parties = votes.select("round", "dept", "venue_id", plain_label("party").alias("party"), "votes")
    parties = parties.groupBy("round", "dept", "venue_id", "party").agg(F.sum("votes").alias("votes")).where("votes > 0")
    first = F.broadcast(finalists(departments).select("dept", plain_label("first_party").alias("first")))
    before, after = F.col("round") == 1, F.col("round") == 2
    venues = parties.join(first, "dept").groupBy("dept", "venue_id").agg(
        F.array_sort(F.collect_list(F.when(before, F.struct("party", "votes")))).alias("counts"),
        F.sum(F.when(before, F.col("votes"))).alias("total"),
        F.sum(F.when(after, F.col("votes"))).alias("weight"),
        F.sum(F.when(after & (F.col("party") == F.col("first")), F.col("votes"))).alias("won"),
    )
    share = lambda c: F.struct(c.party.alias("party"), c.votes.alias("votes"), (c.votes / F.col("total")).alias("share"))
    return venues.where("total > 0 and weight > 0").select(
        "dept",
        "venue_id",
        F.transform("counts", share).alias("shares"),
        (F.coalesce("won", F.lit(0)) / F.col("weight")).alias("outcome"),
        F.col("weight").cast("double").alias("weight"),
    )


def product_sums(venues: DataFrame) -> DataFrame:
    """Per department, the weighted sums of products of every two shares of a venue.

    The outcome takes part as one more share, with a NULL party, so one
    aggregation gives all that least squares need.
    """
    outcome = F.struct(F.lit(None).cast("string").alias("party"), F.lit(0).cast("long").alias("votes"), F.col("outcome").alias("share"))
    one = venues.withColumn("shares", F.concat("shares", F.array(outcome)))
    one = one.select("dept", "weight", "shares", F.posexplode("shares").alias("at", "a"))
    two = one.select("dept", "weight", "a", F.explode(F.slice("shares", F.col("at") + 1, F.size("shares"))).alias("b"))
    return two.groupBy("dept", F.col("a.party").alias("party"), F.col("b.party").alias("other")).agg(
        F.sum(F.col("weight") * F.col("a.share") * F.col("b.share")).alias("products"),
        F.sum("weight").alias("weight"),
        F.sum("a.votes").alias("votes"),
    )


def bounded_least_squares(gram: np.ndarray, cross: np.ndarray) -> np.ndarray:
    """The ``b`` between 0 and 1 with the smallest ``b' gram b - 2 cross' b``.

    Starts with every value at 0 and frees, one at a time, the bounded value
    whose release lowers the sum most. The free values are then solved exactly,
    and those that would leave the bounds stop there. Each release lowers the
    sum, so no set of free values returns and the search ends.
    """
    b = np.zeros(len(cross))
    free = np.zeros(len(cross), dtype=bool)
    tolerance = 1e-12 * max(1.0, float(np.abs(cross).max(initial=0.0)))
    lowest = 0.0
    while True:
        slope = cross - gram @ b
        gain = np.where(free, 0.0, np.where(b <= 0, slope, -slope))
        if gain.max(initial=0.0) <= tolerance:
            return b
        start = b.copy()
        free[int(gain.argmax())] = True
        while free.any():
            target = b.copy()
            rest = cross[free] - gram[np.ix_(free, ~free)] @ b[~free]
            target[free] = np.linalg.lstsq(gram[np.ix_(free, free)], rest, rcond=1e-12)[0]
            step = target - b
            room = np.full(len(b), np.inf)
            room[step > 0] = (1 - b[step > 0]) / step[step > 0]
            room[step < 0] = -b[step < 0] / step[step < 0]
            if room.min() >= 1:
                b = target
                break
            stop = room <= room.min()
            b = np.clip(b + room.min() * step, 0, 1)
            b[stop] = np.round(b[stop])
            free &= ~stop
        value = float(b @ gram @ b - 2 * cross @ b)
        if value >= lowest:
            return start
        lowest = value


def fit_department(sums: pd.DataFrame) -> pd.DataFrame:
    """The transfers of one department from its sums of products."""
    own = sums[sums.party.notna() & (sums.party == sums.other)].sort_values("party")
    at = {party: i for i, party in enumerate(own.party)}
    gram, cross = np.zeros((len(at), len(at))), np.zeros(len(at))
    squares = weight = 0.0
    for row in sums.itertuples():
        if pd.isna(row.party):
            squares, weight = row.products, row.weight
        elif pd.isna(row.other):
            cross[at[row.party]] = row.products
        else:
            gram[at[row.party], at[row.other]] = gram[at[row.other], at[row.party]] = row.products
    b = bounded_least_squares(gram, cross)
    missed = max(0.0, squares - 2 * cross @ b + b @ gram @ b)
    return pd.DataFrame(
        {"dept": own.dept, "party": own.party, "round1_votes": own.votes, "to_first": b, "fit": 1 - (missed / weight) ** 0.5}
    )


def runoff_transfers(votes: DataFrame, departments: DataFrame) -> DataFrame:
    """The part of each party's round-1 voters that chose the first finalist in the runoff, per department.

    ``fit`` is 1 when the transfers explain every venue's runoff exactly.
    Departments without finalists, or without a venue that voted in both
    rounds, have no rows.
    """
    return product_sums(venue_shares(votes, departments)).groupBy("dept").applyInPandas(fit_department, TRANSFERS)

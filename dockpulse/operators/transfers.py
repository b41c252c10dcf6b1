"""Plan short-distance transfers from surplus to deficit stations, nearest pairs first."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    row_number,
    struct,
    when,
)

from dockpulse.functions.columns import sum_where
from dockpulse.functions.geo import hilbert_index, to_millimetres
from dockpulse.operators.numbering import with_running_aggregates, with_row_number
from dockpulse.operators.proximity import LOCATION_KEY, join_within_distance
from dockpulse.session import pickle_module_by_value
from dockpulse.sources.scratch import materialize

TRANSFER_METRES = 1000

# Maximum number of pairs a task holds in memory at a time.
PAIRS_PER_CHUNK = 100_000

_ENDPOINTS = ("from", "to")
_SORT_KEY = ("millimetres", "from_station", "to_station")


def plan_transfers(
    imbalances: DataFrame,
    metres: float = TRANSFER_METRES,
    stretch_pairs: int = PAIRS_PER_CHUNK,
) -> DataFrame:
    """Greedily match surplus and deficit stations within ``metres``, nearest pairs first.

    Each pair transfers as many bikes as possible. The result is identical to a sequential sweep
    but is computed in parallel, since a pair depends only on earlier pairs that share one of its
    stations. Each task takes a spatial chunk of ``stretch_pairs`` pairs and resolves those that
    are next in order at both stations. The few blocked by another chunk are deferred to the next
    pass, where each chunk therefore covers a much larger area.
    """
    pickle_module_by_value(__name__)
    colocated_transfers, stations = _match_colocated_stations(materialize(imbalances))
    surplus = col("surplus")
    sources = stations.where(surplus > 0).select(
        *LOCATION_KEY,
        col("stationcode").alias("from_station"),
        surplus.alias("spare"),
        hilbert_index(col("lat"), col("lng")).alias("curve"),
    )
    destinations = stations.where(surplus < 0).select(
        *LOCATION_KEY, col("stationcode").alias("to_station"), (-surplus).alias("need")
    )
    pairs = join_within_distance(sources, destinations, metres, ["contract"]).drop(
        "lat", "lng"
    )

    results = [colocated_transfers, _sweep(materialize(pairs), stretch_pairs)]
    while not results[-1].where(col("bikes_moved").isNull()).isEmpty():
        results.append(_sweep(_filter_pending_pairs(results[-1]), stretch_pairs))
    columns = ["contract", "from_station", "to_station", "bikes_moved", "metres"]
    transfers = reduce(DataFrame.union, (df.select(*columns) for df in results))
    return transfers.where(col("bikes_moved") > 0)


def _match_colocated_stations(stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return transfers between colocated stations, and all stations with their remaining surplus.

    Zero-distance pairs are matched first, in station code order. This is equivalent to building
    a supply queue and a demand queue per location and splitting both at every station boundary.
    The queues are running totals, so one location's stations can be distributed across tasks.
    """
    shared_locations = stations.groupBy(*LOCATION_KEY).count().where("count > 1")
    # Other stations within 1 mm can tie with colocated ones, so leave such locations to the sweep.
    neighbours = join_within_distance(
        shared_locations, stations.select(*LOCATION_KEY), 0.001, ["contract"]
    )
    isolated = (
        neighbours.groupBy(*LOCATION_KEY, "count")
        .agg(count("*").alias("found"))
        .where("found = count")
    )
    flagged = stations.join(
        isolated.select(*LOCATION_KEY, lit(True).alias("shared")),
        list(LOCATION_KEY),
        "left",
    )
    flagged = materialize(flagged)

    imbalance = F.abs("surplus")
    has_surplus = col("gives")
    queues = flagged.where("shared").withColumns(
        {"gives": col("surplus") > 0, "end": imbalance}
    )
    queues = with_running_aggregates(
        queues, {"end": F.sum}, ["stationcode"], [*LOCATION_KEY, "gives"]
    )
    total_moved = least(
        sum_where(has_surplus, imbalance), sum_where(~has_surplus, imbalance)
    ).alias("moved")
    residual = least(imbalance, greatest(col("end") - col("moved"), lit(0)))
    updated = queues.join(
        queues.groupBy(*LOCATION_KEY).agg(total_moved), list(LOCATION_KEY)
    )
    updated = updated.withColumn(
        "surplus", when(has_surplus, residual).otherwise(-residual)
    )
    unchanged = flagged.where(col("shared").isNull())
    remaining = updated.select(stations.columns).union(
        unchanged.select(stations.columns)
    )
    return _match_queues(
        queues.withColumn("start", col("end") - imbalance)
    ), materialize(remaining)


def _match_queues(queues: DataFrame) -> DataFrame:
    """Emit a transfer between the supply and demand queue heads at each station's start offset."""
    station = struct("end", "stationcode")
    queue_heads = {
        "giver": when(col("gives"), station),
        "taker": when(~col("gives"), station),
    }
    aggregates = dict.fromkeys(queue_heads, F.max)
    transfers = with_running_aggregates(
        queues.withColumns(queue_heads), aggregates, ["start", "end"], LOCATION_KEY
    ).select(
        "contract",
        col("giver.stationcode").alias("from_station"),
        col("taker.stationcode").alias("to_station"),
        (least("giver.end", "taker.end") - col("start")).alias("bikes_moved"),
        lit(0.0).alias("metres"),
    )
    return transfers.dropna()


def _sweep(pairs: DataFrame, stretch_pairs: int) -> DataFrame:
    """Run one matching pass. Pending pairs get null ``bikes_moved``; zero moves are dropped."""
    rank_columns = {
        f"{endpoint}_turn": row_number().over(
            Window.partitionBy("contract", f"{endpoint}_station").orderBy(*_SORT_KEY)
        )
        for endpoint in _ENDPOINTS
    }
    ranked = pairs.withColumn("millimetres", to_millimetres(col("metres"))).withColumns(
        rank_columns
    )
    numbered = with_row_number(
        ranked, "stretch", ["curve", "from_station", "to_station"], ["contract"]
    )
    chunked = numbered.withColumns(
        {
            "stretch": ceil(col("stretch") / stretch_pairs),
            "bikes_moved": lit(None).cast("bigint"),
        }
    )
    matched = chunked.groupBy("contract", "stretch").applyInPandas(
        _match_pairs_greedily, chunked.schema
    )
    return materialize(matched.drop("stretch"))


def _match_pairs_greedily(pairs: pd.DataFrame) -> pd.DataFrame:
    """Repeatedly resolve, as a batch, all pending pairs that rank first at both their stations."""
    pairs = pairs.sort_values(list(_SORT_KEY), ignore_index=True)
    station_codes = pairs[[f"{endpoint}_station" for endpoint in _ENDPOINTS]].to_numpy()
    station_idx = np.unique(station_codes, return_inverse=True)[1].reshape(
        station_codes.shape
    )
    remaining = np.zeros(station_idx.max() + 1, np.int64)
    remaining[station_idx] = pairs[["spare", "need"]].to_numpy()
    # A pair whose global rank exceeds its rank in this chunk is blocked by a pair in another chunk.
    is_blocked = np.any(
        [
            pairs[f"{endpoint}_turn"]
            > pairs.groupby(f"{endpoint}_station").cumcount() + 1
            for endpoint in _ENDPOINTS
        ],
        axis=0,
    )

    moved = np.zeros(len(pairs), np.int64)
    pending = np.arange(len(pairs))
    while True:
        queue_heads = np.full(len(remaining), len(pairs))
        np.minimum.at(queue_heads, station_idx[pending].ravel(), pending.repeat(2))
        ready = pending[
            (queue_heads[station_idx[pending]] == pending[:, None]).all(axis=1)
            & ~is_blocked[pending]
        ]
        if not len(ready):
            break
        moved[ready] = remaining[station_idx[ready]].min(axis=1)
        remaining[station_idx[ready]] -= moved[ready, None]
        pending = pending[remaining[station_idx[pending]].all(axis=1)]
    is_pending = pairs.index.isin(pending)
    return pairs.assign(bikes_moved=pd.arrays.IntegerArray(moved, is_pending))[
        is_pending | (moved > 0)
    ]


def _filter_pending_pairs(sweep_result: DataFrame) -> DataFrame:
    """Return pending pairs whose stations both still have a surplus or deficit."""
    moved = coalesce("bikes_moved", lit(0))
    remaining = {
        quantity_col: col(quantity_col)
        - F.sum(moved).over(Window.partitionBy("contract", station_col))
        for quantity_col, station_col in (
            ("spare", "from_station"),
            ("need", "to_station"),
        )
    }
    return sweep_result.withColumns(remaining).where(
        col("bikes_moved").isNull() & (col("spare") > 0) & (col("need") > 0)
    )

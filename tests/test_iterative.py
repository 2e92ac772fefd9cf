"""Tests that compare iterative operators with Python and SQL reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import product

import pytest

from stormledger.layouts import WIND_VALUES
from stormledger.operators import allocation, hours_clause, joins
from stormledger.operators.clusters import exposure_clusters
from stormledger.queries import events, events_sql, exposure, portfolio, portfolio_sql
from stormledger.queries.data_folder import DataFolder
from stormledger.settings import Simulation
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_location_df,
    records,
    run_query_on_folders,
    collect_tuples,
)


def cluster_by_flood_fill(locations: list[dict]) -> list[tuple]:
    locations_by_cell = defaultdict(list)
    for location in locations:
        lat = location["latitude"]
        lon = location["longitude"]
        if (
            None not in (lat, lon)
            and abs(lat) <= 90
            and abs(lon) <= 180
            and (lat or lon)
        ):
            locations_by_cell[math.floor(64 * lat), math.floor(64 * lon)].append(
                location
            )

    clusters, unvisited = [], set(locations_by_cell)
    while unvisited:
        cluster_cells = [unvisited.pop()]
        for row, column in cluster_cells:
            neighbours = unvisited & set(
                product(range(row - 1, row + 2), range(column - 1, column + 2))
            )
            unvisited -= neighbours
            cluster_cells += neighbours
        cluster_locations = [
            location for cell in cluster_cells for location in locations_by_cell[cell]
        ]
        insured_value = sum(
            max(location.get(name) or 0.0, 0.0)
            for location in cluster_locations
            for name in WIND_VALUES
        )
        clusters.append(
            (
                min(location["line_no"] for location in cluster_locations),
                len(cluster_cells),
                len(cluster_locations),
                insured_value,
            )
        )
    return clusters


def test_clusters_match_flood_fill_reference(spark, all_tables):
    for data_dir, result in run_query_on_folders(
        spark, exposure.exposure_clusters, all_tables
    ):
        assert_same_rows(
            collect_tuples(result),
            cluster_by_flood_fill(records(data_dir, "locations")),
        )


@pytest.mark.usefixtures("many_tasks")
def test_clusters_connect_long_chains_but_do_not_cross_the_antimeridian(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    diagonal_points = [(n / 64, (1 - n) / 64) for n in range(-1500, 1500) if n != 1000]
    antimeridian_points = [(50, 180), (50, -180), (50 + 1 / 64, -180)]
    locations_df = make_location_df(
        spark,
        [
            {"latitude": lat, "longitude": lon}
            for lat, lon in diagonal_points + antimeridian_points
        ],
    )
    assert sorted(collect_tuples(exposure_clusters(locations_df), "cell_count")) == [
        (1,),
        (2,),
        (499,),
        (2500,),
    ]


def prune_sequentially(
    data_dir: str, tail_size: int, max_accounts: int = 5
) -> list[tuple]:
    locations = sorted(
        records(data_dir, "locations"), key=lambda location: -location["line_no"]
    )
    account_by_location = {
        location["locnum"]: location["accntnum"]
        for location in locations
        if location["locnum"] is not None
    }
    rows = [
        (
            row["periodid"],
            account_by_location.get(row["locationid"]),
            row["loss"] or 0.0,
        )
        for row in records(data_dir, "losses_gr")
        if row["periodid"] is not None
    ]

    def get_top_totals(keyed_amounts, limit: int) -> dict:
        totals = Counter()
        for key, amount in keyed_amounts:
            totals[key] += amount
        return dict(
            sorted(totals.items(), key=lambda item: (-item[1], item[0]))[:limit]
        )

    steps, tail = [], get_top_totals(
        ((period, loss) for period, _, loss in rows), tail_size
    )
    for step_no in range(1, max_accounts + 1):
        top_contributor = get_top_totals(
            (
                (account, loss)
                for period, account, loss in rows
                if period in tail and account
            ),
            1,
        )
        if sum(top_contributor.values()) <= 0:
            break
        rows = [row for row in rows if row[1] not in top_contributor]
        previous_tail, tail = tail, get_top_totals(
            ((period, loss) for period, _, loss in rows), tail_size
        )
        steps.append(
            (
                step_no,
                *top_contributor,
                *(
                    sum(amounts.values()) / tail_size
                    for amounts in (top_contributor, previous_tail, tail)
                ),
            )
        )
    return steps


def test_account_pruning_matches_sequential_reference(spark, all_tables):
    for data_dir, result in run_query_on_folders(
        spark, portfolio.prune_accounts, all_tables
    ):
        assert_same_rows(collect_tuples(result), prune_sequentially(data_dir, 1000))


def test_pruning_a_short_tail_stops_when_no_accounts_remain(spark, odd_tables):
    reader = DataFolder(spark, odd_tables)
    losses_df = reader.gross("periodid", "locationid", "loss")
    steps_df = allocation.prune_accounts(
        losses_df, reader.locations(), Simulation(1000, 1), most_accounts=20
    )
    expected = prune_sequentially(odd_tables, 4, 20)
    assert 0 < len(expected) < 20
    assert_same_rows(steps_df, expected)


@pytest.mark.usefixtures("many_tasks")
def test_sort_fallback_for_large_tail_matches_reference_sql(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(allocation, "LONGEST_LISTED_TAIL", 10)
    result = portfolio.tail_share_by_location(spark, odd_tables).toArrow()
    assert_matches_sql(result, portfolio_sql.TAIL_SHARE_BY_LOCATION, odd_tables)


@pytest.mark.usefixtures("many_tasks")
def test_timelines_over_single_task_limit_match_reference_sql(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(hours_clause, "LONGEST_SHORT_TIMELINE", 3)
    result = events.hours_clause_occurrences(spark, odd_tables).toArrow()
    assert_matches_sql(result, events_sql.HOURS_CLAUSE_OCCURRENCES, odd_tables)

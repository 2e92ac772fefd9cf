"""Tests for sketches, confidence intervals and fitted models, using exact results or holdout accuracy."""

from __future__ import annotations

import math
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormledger.layouts import LOSS_ROW
from stormledger.models.locations import impute_building_values, predict_location_aal
from stormledger.models.plausibility import flag_implausible_losses
from stormledger.models.policy_terms import predict_gross_loss
from stormledger.models.scenarios import cluster_events
from stormledger.models.tail import fit_pareto_tails
from stormledger.operators.events import estimate_footprints
from stormledger.operators.periods import compute_aep_confidence_intervals
from stormledger.queries import curves, events, models, statistics
from stormledger.queries.data_folder import DataFolder
from stormledger.settings import STANDARD_LOBS, Simulation
from tests.support import (
    assert_same_rows,
    data_dir,
    make_location_df,
    make_loss_row,
    make_loss_df,
    records,
    run_query_on_folders,
    run_sql,
    collect_tuples,
)


@pytest.fixture(scope="module")
def folders(all_tables) -> list[str]:
    """Return a dataset large enough to measure accuracy, followed by the standard, edge-case and empty datasets."""
    return [data_dir("sf0.1"), *all_tables]


def test_approx_quantiles_are_within_rank_tolerance(spark, folders):
    for folder, result in run_query_on_folders(
        spark, statistics.approx_loss_quantiles, folders
    ):
        losses = {}
        for perspective in ("GU", "GR"):
            sql = f"SELECT lobname, list(loss ORDER BY loss) FROM losses_{perspective} WHERE loss NOTNULL GROUP BY 1"
            losses |= {
                (perspective, lob): np.array(amounts)
                for lob, amounts in collect_tuples(run_sql(sql, folder))
            }
        assert result.num_rows == 6 * len(losses)
        for perspective, lob, per_mille, row_count, loss in collect_tuples(result):
            group = losses[perspective, lob]
            tolerance = row_count / 2000 + 1
            assert row_count == len(group) and loss in group
            assert (
                (group < loss).sum() + 1 - tolerance
                <= per_mille / 1000 * row_count
                <= (group <= loss).sum() + tolerance
            )


def test_small_footprints_are_exact(spark, all_tables):
    expected_sql = """
    SELECT eventid, count(*), sum(loss), count(DISTINCT locationid) FROM losses_gu
    WHERE eventid NOTNULL AND locationid NOTNULL AND loss > 0 GROUP BY 1"""
    for folder, result in run_query_on_folders(
        spark, events.approx_event_footprints, all_tables
    ):
        assert_same_rows(
            collect_tuples(result), collect_tuples(run_sql(expected_sql, folder))
        )


def test_large_footprint_is_within_tolerance_and_ignores_duplicates(spark):
    losses_df = spark.range(200_000).selectExpr(
        "1L AS eventid", "id AS locationid", "1.0D AS loss"
    )
    estimate, estimate_with_duplicates = (
        estimate_footprints(df).first().location_count
        for df in (losses_df, losses_df.union(losses_df).repartition(5))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(200_000, rel=0.04)


def test_confidence_intervals_are_within_binomial_rank_bounds(spark, all_tables):
    totals_sql = "SELECT greatest(sum(loss), 0) FROM losses_gu WHERE periodid NOTNULL GROUP BY periodid ORDER BY 1 DESC"
    for folder, result in run_query_on_folders(
        spark, curves.ep_confidence_intervals, all_tables
    ):
        loss_by_rank = defaultdict(
            float, enumerate(run_sql(totals_sql, folder)[0].to_pylist(), 1)
        )
        assert result.num_rows == 12
        for target, aep, low, high in collect_tuples(result):
            rank = 250_000 // target
            rank_stddev = math.sqrt(rank * (1 - 1 / target))
            min_offset = math.floor(rank_stddev - 2)
            max_offset = math.ceil(2.4 * rank_stddev + 2)
            assert aep == loss_by_rank[rank]
            assert (
                loss_by_rank[rank + max_offset]
                <= low
                <= loss_by_rank[rank + min_offset]
            )
            assert (
                loss_by_rank[rank - min_offset]
                <= high
                <= loss_by_rank[rank - max_offset]
            )


def test_confidence_intervals_match_bootstrap(spark):
    totals = np.arange(1.0, 2001.0)
    losses_df = make_loss_df(
        spark, [make_loss_row(periodid=int(total), loss=total) for total in totals]
    )
    resamples = -np.sort(-np.random.default_rng(0).choice(totals, (2000, len(totals))))
    for target, _, low, high in collect_tuples(
        compute_aep_confidence_intervals(losses_df, Simulation(2000, 1), (100, 20, 4))
    ):
        assert (low, high) == pytest.approx(
            np.percentile(resamples[:, 2000 // target - 1], [5, 95]), abs=2.5
        )


def log_likelihood(excesses: np.ndarray, shape: float, scale: float) -> float:
    base = 1 + shape * excesses / scale
    return (
        -math.log(scale) - (1 + 1 / shape) * np.log(base).mean()
        if base.min() > 0
        else -math.inf
    )


def find_max_log_likelihood(excesses: np.ndarray) -> float:
    """Return the maximum log-likelihood, using a grid search over shape and a ternary search over scale."""
    best = -math.inf
    for shape in np.linspace(-0.5, 2, 200):
        low = math.log(max(-shape * excesses.max(), 1e-9))
        high = math.log(3 * excesses.max())
        for _ in range(40):
            mid_low = low + (high - low) / 3
            mid_high = high - (high - low) / 3
            is_increasing = log_likelihood(
                excesses, shape, math.exp(mid_low)
            ) <= log_likelihood(excesses, shape, math.exp(mid_high))
            low, high = (mid_low, high) if is_increasing else (low, mid_high)
        best = max(best, log_likelihood(excesses, shape, math.exp(high)))
    return best


def assert_optimal_tail_fits(
    fits: list[tuple], losses_by_lob: dict[str, list[float]]
) -> None:
    assert {lob for lob, *_ in fits} == set(losses_by_lob)
    for lob, threshold, excess_count, shape, scale in fits:
        sorted_losses = -np.sort(-np.array(losses_by_lob[lob]))
        excesses = sorted_losses[sorted_losses > threshold] - threshold
        assert (threshold, excess_count) == (
            sorted_losses[math.ceil(len(sorted_losses) / 10) - 1],
            len(excesses),
        )
        if excess_count < 30:
            assert shape is scale is None
        else:
            assert -0.5 <= shape <= 2 and scale > 0
            assert (
                log_likelihood(excesses, shape, scale)
                > find_max_log_likelihood(excesses) - 0.0005
            )


def test_pareto_tail_fits_maximize_likelihood_per_lob(spark, folders):
    event_losses_sql = """
    SELECT lobname, list(loss) FROM (
        SELECT lobname, sum(loss) AS loss FROM losses_gu SEMI JOIN lobs USING (lobname)
        WHERE periodid NOTNULL GROUP BY lobname, periodid, eventid, eventdate
    ) WHERE loss > 0 GROUP BY 1"""
    for folder, result in run_query_on_folders(
        spark, models.fit_tail_distribution, folders
    ):
        assert_optimal_tail_fits(
            collect_tuples(result),
            dict(collect_tuples(run_sql(event_losses_sql, folder))),
        )


def test_pareto_shape_is_clamped_for_very_light_and_heavy_tails(spark):
    rng = Random(3)
    samplers = {
        "uniform": rng.random,
        "exponential": lambda: rng.expovariate(0.001),
        "wild": lambda: rng.paretovariate(0.25),
        "two amounts": lambda: 7.0 if rng.random() < 0.07 else 2.0,
        "at a limit": lambda: min(rng.expovariate(1), 3 + rng.random() / 100),
    }
    losses = {
        name: [sampler() for _ in range(1500)] for name, sampler in samplers.items()
    }
    rows = [
        make_loss_row(lobname=name, periodid=n, loss=loss)
        for name in losses
        for n, loss in enumerate(losses[name])
    ]
    assert_optimal_tail_fits(
        collect_tuples(fit_pareto_tails(make_loss_df(spark, rows))), losses
    )


def absolute_error_ratio(
    pdf, label_col: str, prediction_col: str, baseline_col: str
) -> float:
    """Return the holdout absolute error divided by that of a baseline proportional to `baseline_col`."""
    train_pdf = pdf[~pdf.is_test]
    test_pdf = pdf[pdf.is_test]
    baseline = (
        test_pdf[baseline_col]
        * train_pdf[label_col].sum()
        / train_pdf[baseline_col].sum()
    )
    return (test_pdf[label_col] - test_pdf[prediction_col]).abs().sum() / (
        test_pdf[label_col] - baseline
    ).abs().sum()


def test_gross_loss_prediction_beats_constant_ratio_baseline(spark, folders):
    expected_sql = """
    SELECT periodid, eventid, eventdate, locationid, sum(gu), coalesce(sum(gr), 0), periodid % 5 = 0
    FROM (SELECT *, loss AS gu FROM losses_gu UNION ALL BY NAME SELECT *, loss AS gr FROM losses_gr)
    WHERE periodid NOTNULL AND locationid NOTNULL GROUP BY ALL HAVING sum(gu) > 0"""
    for index, (folder, result) in enumerate(
        run_query_on_folders(spark, models.predict_gross_loss, folders)
    ):
        pdf = result.to_pandas()
        assert pdf.predicted_loss.between(0, pdf.gu_loss).all()
        if index > 0:
            assert_same_rows(
                collect_tuples(result.drop("predicted_loss")),
                collect_tuples(run_sql(expected_sql, folder)),
            )
        if index < 2:
            assert (
                absolute_error_ratio(pdf, "gr_loss", "predicted_loss", "gu_loss") < 0.6
            )


def test_location_aal_prediction_beats_constant_rate_baseline(spark, folders):
    expected_sql = """
    SELECT locnum, greatest(wscv1val, 0) + greatest(wscv2val, 0) + greatest(wscv3val, 0),
           (SELECT coalesce(sum(loss), 0) / 250000 FROM losses_gu WHERE locationid = locnum), locnum % 5 = 0
    FROM locations WHERE line_no IN (SELECT min(line_no) FROM locations WHERE locnum NOTNULL GROUP BY locnum)"""
    results = run_query_on_folders(spark, models.predict_location_aal, folders)
    for folder, result in results:
        assert (result.to_pandas().predicted_aal >= 0).all()
        assert_same_rows(
            collect_tuples(result.drop("predicted_aal")),
            collect_tuples(run_sql(expected_sql, folder)),
        )
    assert (
        absolute_error_ratio(
            results[0][1].to_pandas(), "aal", "predicted_aal", "wind_value"
        )
        < 0.9
    )


def test_building_value_imputation_beats_mean_baseline(spark, folders):
    for index, (folder, result) in enumerate(
        run_query_on_folders(spark, models.impute_building_values, folders)
    ):
        pdf = result.to_pandas()
        assert (
            len(pdf) == len(records(folder, "locations"))
            and (pdf.estimated_value > 0).all()
        )
        assert ((pdf.row_use != "missing") == (pdf.wscv1val > 0)).all()
        if index < 2:
            train_pdf = pdf[pdf.row_use == "train"]
            test_pdf = pdf[pdf.row_use == "test"]
            model_error = np.log(test_pdf.estimated_value / test_pdf.wscv1val)
            baseline_error = (
                np.log(test_pdf.wscv1val) - np.log(train_pdf.wscv1val).mean()
            )
            assert np.linalg.norm(model_error) < 0.6 * np.linalg.norm(baseline_error)


def test_models_learn_high_cardinality_zone_effects(spark):
    def uniform_hash(*columns) -> F.Column:
        return F.pmod(F.xxhash64(*columns), F.lit(1000)) / 1000

    zone = F.col("id") % 3001
    dtypes = make_location_df(spark, [{}]).drop("line_no").dtypes
    locations_df = spark.range(60_000).withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in dtypes}
    )
    locations_df = locations_df.withColumns(
        {"line_no": F.col("id"), "locnum": F.col("id"), "zonecode": zone.cast("string")}
    )
    locations_df = locations_df.withColumn(
        "wscv1val", F.exp(10 + 4 * uniform_hash(zone) + 0.3 * uniform_hash("id"))
    )
    imputed_pdf = (
        impute_building_values(locations_df).where("row_use = 'test'").toPandas()
    )
    assert (
        np.log(imputed_pdf.estimated_value / imputed_pdf.wscv1val).std()
        < 0.2 * np.log(imputed_pdf.wscv1val).std()
    )

    rate = F.exp(-3 * uniform_hash(F.lit("hazard"), zone))
    losses_df = locations_df.select(
        F.col("id").alias("locationid"), (F.col("wscv1val") * rate).alias("loss")
    )
    test_pdf = predict_location_aal(losses_df, locations_df).where("is_test").toPandas()
    baseline = test_pdf.wind_value * test_pdf.aal.sum() / test_pdf.wind_value.sum()
    assert (test_pdf.predicted_aal - test_pdf.aal).abs().sum() < 0.5 * (
        baseline - test_pdf.aal
    ).abs().sum()


def test_predictions_are_independent_of_holdout_labels_and_partitioning(spark):
    reader = DataFolder(spark, data_dir("sf0.01"))
    ground_up_df, gross_df, locations_df = (
        *reader.ground_up_and_gross(*LOSS_ROW),
        reader.locations(),
    )

    def perturb(df, column: str, id_column: str):
        return df.withColumn(
            column, F.expr(f"if({id_column} % 5 = 0, 9 * {column}, {column})")
        ).repartition(5)

    predictions_by_label = {
        "gr_loss": [
            predict_gross_loss(ground_up_df, df)
            for df in (gross_df, perturb(gross_df, "loss", "periodid"))
        ],
        "aal": [
            predict_location_aal(df, locations_df)
            for df in (ground_up_df, perturb(ground_up_df, "loss", "locationid"))
        ],
        "wscv1val": [
            impute_building_values(df)
            for df in (locations_df, perturb(locations_df, "wscv1val", "line_no"))
        ],
    }
    for label, (original_df, perturbed_df) in predictions_by_label.items():
        assert_same_rows(
            perturbed_df.drop(label), collect_tuples(original_df.drop(label))
        )


def test_infers_policy_terms_from_location_losses(spark):
    claims = {period: 100.0 * (period * 7 % 41 + 1) for period in range(1, 42)}
    payouts = {
        period: 0.8 * min(max(claim - 500, 0), 2000) for period, claim in claims.items()
    }
    ground_up_df, gross_df = (
        make_loss_df(spark, [make_loss_row(periodid=p, loss=x[p]) for p in x])
        for x in (claims, payouts)
    )
    assert dict(
        collect_tuples(
            predict_gross_loss(ground_up_df, gross_df), "periodid", "predicted_loss"
        )
    ) == pytest.approx(payouts)


def test_clusters_are_compact_and_report_distance_to_centroid(spark, folders):
    share_exprs = ", ".join(
        f"coalesce(sum(loss) FILTER (lobname = '{lob}'), 0) / sum(loss)"
        for lob in STANDARD_LOBS
    )
    sql = f"""
    SELECT eventid, sum(loss) AS total_loss, {share_exprs} FROM losses_gu SEMI JOIN lobs USING (lobname)
    WHERE eventid NOTNULL AND loss > 0 GROUP BY 1 ORDER BY 1"""
    for folder, result in run_query_on_folders(
        spark, models.event_scenario_groups, folders
    ):
        pdf = result.sort_by("eventid").to_pandas()
        expected = run_sql(sql, folder)
        assert_same_rows(
            collect_tuples(result, "eventid", "total_loss"),
            collect_tuples(expected, "eventid", "total_loss"),
        )
        profiles = expected.to_pandas().iloc[:, 2:]
        offsets = profiles - profiles.groupby(pdf.scenario).transform("mean")
        assert pdf.scenario.between(0, 7).all()
        assert np.allclose(pdf.distance, np.linalg.norm(offsets, axis=1))
        if len(pdf) >= 100:
            assert (pdf.distance**2).sum() < 0.35 * (
                (profiles - profiles.mean()) ** 2
            ).to_numpy().sum()


@pytest.mark.usefixtures("many_tasks")
def test_clustering_is_independent_of_partitioning(spark):
    losses_df = DataFolder(spark, data_dir("sf0.01")).ground_up(*LOSS_ROW)
    assert_same_rows(
        cluster_events(losses_df.repartition(7)),
        collect_tuples(cluster_events(losses_df)),
    )


def test_events_with_identical_profiles_form_one_cluster(spark):
    clustered_df = cluster_events(
        make_loss_df(spark, [make_loss_row(eventid=n, loss=n) for n in range(1, 20)])
    )
    assert len(set(collect_tuples(clustered_df, "scenario", "distance"))) == 1


def test_flags_only_injected_anomalies(spark):
    rng = Random(5)
    locations = [
        {
            "locnum": n,
            "zonecode": f"Z{n % 4}",
            "bldgclass": f"B{n % 3}",
            "wscv1val": 10 ** rng.uniform(5, 8),
        }
        for n in range(120)
    ]

    def sample_typical_loss(event_id: int, location: dict) -> float:
        effects = event_id / 3 + location["locnum"] % 4 / 2 + location["locnum"] % 3 / 2
        return location["wscv1val"] * math.exp(-12 + effects + rng.uniform(-0.5, 0.5))

    rows = [
        make_loss_row(
            eventid=e, locationid=loc["locnum"], loss=sample_typical_loss(e, loc)
        )
        for e in range(12)
        for loc in locations
    ]
    anomalies = {
        "unusually_high": {
            "eventid": 0,
            "loss": 30 * sample_typical_loss(0, locations[1]),
        },
        "unusually_low": {
            "eventid": 11,
            "loss": sample_typical_loss(11, locations[1]) / 30,
        },
        "above_insured_value": {"loss": 2 * locations[1]["wscv1val"]},
        "negative_loss": {"loss": -5.0},
        "unknown_location": {"locationid": None},
        "no_insured_value": {"peril": "EQ"},
        "unknown_peril": {"peril": None, "loss": 1e13},
    }
    rows.append(make_loss_row(periodid=99, peril="ws", loss=1e13))
    rows += [
        make_loss_row(periodid=period, **row)
        for period, row in enumerate(anomalies.values(), 100)
    ]
    flagged_df = flag_implausible_losses(
        make_loss_df(spark, rows), make_location_df(spark, locations)
    )
    assert_same_rows(
        flagged_df.select("periodid", "reason"),
        enumerate(["unknown_peril", *anomalies], 99),
    )


def test_flag_rate_is_low_on_standard_dataset(spark, all_tables):
    (folder, standard), (_, edge_case), (_, empty) = run_query_on_folders(
        spark, models.flag_implausible_losses, all_tables
    )
    assert 0 < standard.num_rows < 0.03 * len(records(folder, "losses_gu"))
    assert edge_case.num_rows > 0 and empty.num_rows == 0

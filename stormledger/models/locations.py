"""Regression models that predict a location's building value and annual loss from building attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.amounts import zero_if_null, positive_part
from stormledger.layouts import INSURED_VALUES
from stormledger.models.linear import Features, fit_linear
from stormledger.operators.locations import EARTHQUAKE, WIND, deduplicate_locations
from stormledger.settings import STANDARD_RUN, Simulation
from stormledger.workspace import materialize

# Rows whose ID is divisible by this are held out as the test set.
HOLDOUT_MODULUS = 5

UNKNOWN_YEAR = 9999
BUILDING_ATTRIBUTES = (
    "floorarea",
    "numstories",
    "yearbuilt",
    "occtype",
    "bldgclass",
    "zonecode",
)

# Fraction of the mean annual loss added to each annual loss so the log transform is defined for zero losses.
LOSS_FLOOR_SHARE = 0.05


def is_held_out(id_column: str) -> Column:
    """Return a boolean column that is true for rows in the holdout set."""
    return F.col(id_column) % HOLDOUT_MODULUS == 0


def _building_features(**extra_numeric: Column) -> Features:
    year = F.when(F.col("yearbuilt").between(1, UNKNOWN_YEAR - 1), F.col("yearbuilt"))
    log_area = F.log("floorarea")
    return Features(
        numbers={
            "log_area": log_area,
            "log_storeys": F.log("numstories"),
            "decade": year / 10,
            **extra_numeric,
        },
        categories={
            "use": F.col("occtype"),
            "construction": F.col("bldgclass"),
            "zone": F.col("zonecode"),
            # When floor area is missing, occupancy type also acts as a proxy for building size.
            "use_without_area": F.when(log_area.isNull(), F.col("occtype")),
        },
    )


def impute_building_values(
    locations: DataFrame, value_column: str = WIND.value_columns[0]
) -> DataFrame:
    """Predict `estimated_value` for each row from its building attributes. Insured values are never features.

    `row_use` is "missing" where the value is null or non-positive, and "train" or "test" otherwise.
    """
    value = F.col(value_column)
    split_label = F.when(is_held_out("line_no"), "test").otherwise("train")
    split_df = locations.withColumn(
        "row_use", F.when(value > 0, split_label).otherwise("missing")
    )
    model = fit_linear(
        split_df.filter(F.col("row_use") == "train"), F.log(value), _building_features()
    )
    predictions = model.predict(
        split_df.select("line_no", value_column, "row_use", *BUILDING_ATTRIBUTES),
        "log_value",
    )
    return predictions.select(
        "line_no", value_column, "row_use", F.exp("log_value").alias("estimated_value")
    )


def predict_location_aal(
    losses: DataFrame, locations: DataFrame, simulation: Simulation = STANDARD_RUN
) -> DataFrame:
    """Return each location's average annual loss and a `predicted_aal` based on its attributes and insured values.

    The model is fitted in log space, so it predicts a typical loss rather than the mean. This limits the
    influence of outliers, but the predictions sum to less than the portfolio loss.
    """
    loss_totals = losses.groupBy(F.col("locationid").alias("locnum")).agg(
        F.sum("loss").alias("loss")
    )
    joined = deduplicate_locations(
        locations, [*BUILDING_ATTRIBUTES, *INSURED_VALUES]
    ).join(loss_totals, "locnum", "left")
    aal_df = joined.withColumns(
        {
            "wind_value": WIND.insured_value,
            "aal": zero_if_null("loss") / simulation.periods,
        }
    )
    split_df = materialize(aal_df.withColumn("is_test", is_held_out("locnum")))
    train_df = split_df.filter(~F.col("is_test"))
    mean_aal = train_df.agg(F.avg(positive_part("aal"))).first()[0]
    offset = float(f"{LOSS_FLOOR_SHARE * mean_aal:.3g}") if mean_aal else 1.0
    features = _building_features(
        log_wind=F.log("wind_value"), log_earthquake=F.log(EARTHQUAKE.insured_value)
    )
    model = fit_linear(train_df, F.log(positive_part("aal") + offset), features)
    predicted_aal = positive_part(F.exp("log_aal") - offset).alias("predicted_aal")
    return model.predict(split_df, "log_aal").select(
        "locnum", "wind_value", "aal", "is_test", predicted_aal
    )

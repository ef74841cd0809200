"""Predict a patient's next room from the room transitions of patients in the same age band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.ages import age_band
from wardlake.functions.times import timestamp_literal
from wardlake.plans.models import CUTOFF_DATE
from wardlake.plans.usage.flow import get_room_transitions
from wardlake.runtime import materialize
from wardlake.schemas import ACTIVITY_LOG, PATIENTS
from wardlake.sources.tables import read_table

_UNKNOWN_AGE_BAND = "unknown"


def predict_next_room(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = CUTOFF_DATE,
    smoothing: float = 20.0,
) -> DataFrame:
    """Return the predicted and actual destination of each transition starting at or after `cutoff`.

    The model is a Markov chain per age band, trained on transitions that ended before the cutoff.
    Each band uses the room's overall distribution as a prior, worth `smoothing` pseudo-counts, so
    sparse bands stay close to it. Rooms with no outgoing training transitions get no prediction.
    """
    age_bands = read_table(spark, data_dir, PATIENTS).select(
        "patient_id", age_band(F.col("age"), _UNKNOWN_AGE_BAND).alias("band")
    )
    transitions = materialize(
        get_room_transitions(read_table(spark, data_dir, ACTIVITY_LOG))
        .join(age_bands, "patient_id", "left")
        .select(
            "log_id",
            "from_room_id",
            "to_room_id",
            F.coalesce("band", F.lit(_UNKNOWN_AGE_BAND)).alias("band"),
            (F.col("to_ts") < timestamp_literal(cutoff)).alias("is_past"),
            (F.col("from_ts") >= timestamp_literal(cutoff)).alias("is_future"),
        )
    )
    next_room_lookup = materialize(
        _fit_transitions(transitions.filter("is_past"), smoothing)
    )
    predicted_room = F.coalesce(
        F.try_element_at("next_by_band", F.col("band")), "usual_next"
    )
    return (
        transitions.filter("is_future")
        .join(next_room_lookup, "from_room_id", "left")
        .select(
            "log_id",
            "from_room_id",
            F.col("to_room_id").alias("actual_room_id"),
            predicted_room.alias("predicted_room_id"),
        )
    )


def _fit_transitions(transitions: DataFrame, smoothing: float) -> DataFrame:
    """Return each room's default destination (`usual_next`) and band overrides (`next_by_band`)."""
    counts = transitions.groupBy("from_room_id", "to_room_id", "band").count()
    # Window partitions stay small: at most one aggregated row per destination and band.
    room_window = Window.partitionBy("from_room_id")
    transition_window = Window.partitionBy("from_room_id", "to_room_id")
    scored = (
        counts.withColumn("departures", F.sum("count").over(room_window))
        .withColumn(
            "prior",
            smoothing * F.sum("count").over(transition_window) / F.col("departures"),
        )
        .withColumn("usual_next", _top_destination_by("prior").over(room_window))
        .withColumn("usual_prior", F.max("prior").over(room_window))
        .withColumn("score", F.col("count") + F.col("prior"))
    )
    return (
        scored.filter(F.col("score") > F.col("usual_prior"))
        .groupBy("from_room_id", "usual_next", "band")
        .agg(_top_destination_by("score").alias("next"))
        .groupBy("from_room_id", "usual_next")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "next"))).alias(
                "next_by_band"
            )
        )
    )


def _top_destination_by(score_column: str) -> Column:
    """Return the destination with the highest `score_column`, breaking ties by lowest room id."""
    return F.min_by("to_room_id", F.struct(-F.col(score_column), "to_room_id"))

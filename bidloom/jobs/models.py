"""Jobs that fit models for capacity and delivery planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bidloom.jobs.common import resolve_output_dir
from bidloom.operators.models import segments
from bidloom.operators.models.fill_probability import FillModel, build_labelled_features
from bidloom.operators.models.forecast import forecast_day
from bidloom.operators.models.holdout import get_holdout_start_ms
from bidloom.operators.models.zipf import fit_daily_exponents
from bidloom.sources.inputs import read_table
from bidloom.sources.outputs import publish


def user_zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily traffic skew across users by fitting a Zipf exponent.

    Compare it with the exponent of ``skewed_request_feed`` to check whether load tests are realistic.
    """
    return fit_daily_exponents(read_table(spark, data_dir, "auction_results"))


def fill_probability_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a fill probability model and score a holdout set of the log's last two days.

    Writes ``fill_model`` (for scoring future auctions), ``held_out_scores`` and ``held_out_errors``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    results = read_table(spark, data_dir, "auction_results")
    is_holdout = col("ts_millis") >= get_holdout_start_ms(results, days=2)
    FillModel.fit(build_labelled_features(results.filter(~is_holdout))).save(
        f"{output_path}/fill_model"
    )
    model = FillModel.load(spark, f"{output_path}/fill_model")
    predictions = model.score(
        build_labelled_features(results.filter(is_holdout))
    ).select("record_id", "filled", "p_fill")
    predictions = publish(predictions, f"{output_path}/held_out_scores")
    publish(model.errors(predictions), f"{output_path}/held_out_errors")
    return predictions


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly auctions and fills for the log's last day from the preceding days.

    Includes actual counts so the forecast error can be evaluated before it is used for planning.
    """
    results = read_table(spark, data_dir, "auction_results")
    return forecast_day(results, get_holdout_start_ms(results, days=1))


def audience_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Cluster identified users into six segments by the ad categories they were served.

    Categories in the same segment compete for the same users. Writes each segment's centroid to
    ``segment_profiles``.
    """
    profiles = segments.build_category_profiles(
        read_table(spark, data_dir, "impressions")
    )
    assignments = segments.assign_segments(profiles, seed=seed)
    centroids = publish(
        segments.compute_centroids(assignments),
        f"{resolve_output_dir(spark, output_dir)}/segment_profiles",
    )
    return segments.compute_centroid_distances(assignments, centroids)

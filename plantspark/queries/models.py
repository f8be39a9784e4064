"""Queries that fit, save and apply models. Supervised models are tested on the last 25% of the time range."""

from pyspark.sql import DataFrame, SparkSession

from plantspark.config import DEFAULT_CONFIG
from plantspark.models import anomalies, defects, failures, modes, repair_search
from plantspark.plans.features import hourly_features
from plantspark.plans.silver import range_flag, filter_valid_rows
from plantspark.queries.cross_feed import inspection_conditions
from plantspark.queries.plant import Plant
from plantspark.sources.feeds import INGEST_SEQ, QUESTIONS
from plantspark.sources.layers import Layer
from plantspark.sources.scratch import materialize, scratch_path

_READING_COLUMNS = (INGEST_SEQ, "line_id", "timestamp", "machine_state")


def _create_model_layer(spark: SparkSession) -> Layer:
    return Layer(spark, scratch_path(spark, "model"))


def _valid_readings(plant: Plant, *required: str) -> DataFrame:
    valid_df = filter_valid_rows(plant.readings(fill=False), *required)
    return materialize(
        valid_df.select(
            *_READING_COLUMNS, *DEFAULT_CONFIG.measurements, anomalies.LABEL
        )
    )


def _backtest(plant: Plant, forecast: failures.FailureForecast) -> DataFrame:
    signals = failures.WEAR_SIGNALS
    reading_cols = (
        "line_id",
        "timestamp",
        "machine_state",
        *signals,
        *map(range_flag, signals),
    )
    readings = materialize(plant.readings(*signals, fill=False).select(*reading_cols))
    states = materialize(plant.states())
    hourly_df = hourly_features(
        readings, states, plant.work_orders(), plant.quality_kpis()
    )
    features_df = failures.with_wear_features(hourly_df, readings)
    return forecast.backtest(features_df, states, _create_model_layer(plant.spark))


def failure_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a line fails within the next four hours, alongside the actual outcome."""
    return _backtest(Plant(spark, data_dir), failures.failure_within())


def time_to_failure_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hours until a line's next failure, up to one shift ahead, for crew scheduling."""
    return _backtest(Plant(spark, data_dir), failures.time_to_failure())


def defect_rate_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each inspection period's defect rate from its process conditions."""
    return defects.backtest(
        inspection_conditions(spark, data_dir), _create_model_layer(spark)
    )


def anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict anomaly probabilities for the latest readings with a classifier trained on labelled history."""
    readings = _valid_readings(Plant(spark, data_dir), "line_id", "timestamp")
    return anomalies.backtest(readings, _create_model_layer(spark))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each valid reading, relative to its line and machine state."""
    readings = _valid_readings(Plant(spark, data_dir), "line_id", "timestamp").drop(
        anomalies.LABEL
    )
    model_layer = _create_model_layer(spark)
    anomalies.fit_baselines(readings, model_layer)
    return anomalies.score(readings, model_layer).select(*_READING_COLUMNS, "score")


def operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid reading an operating mode from measurements alone, to cross-check reported states."""
    readings = _valid_readings(Plant(spark, data_dir))
    model_layer = _create_model_layer(spark)
    modes.fit_modes(readings, DEFAULT_CONFIG.measurements, model_layer)
    return modes.assign_modes(readings, model_layer).select(
        *_READING_COLUMNS, "mode_id"
    )


def maintenance_knowledge_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all work orders, and retrieve the past repairs most similar to each line's latest failure."""
    index = _create_model_layer(spark)
    repair_search.build_index(Plant(spark, data_dir).work_orders(), index)
    return repair_search.find_similar_repairs(index)


def maintenance_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the five most relevant earlier repairs for each question asked by an engineer."""
    plant = Plant(spark, data_dir)
    index = _create_model_layer(spark)
    repair_search.build_index(plant.work_orders(), index)
    return repair_search.answer_questions(index, plant.raw(QUESTIONS))

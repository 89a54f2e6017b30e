"""Queries that train user profiles on activity before 9 March 2024 and score later activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.times import DAY, utc
from wardlight.jobs import profiles
from wardlight.operators.filters import in_range
from wardlight.plans.workspace import create_batch_job_args, create_stream_run
from wardlight.profiles import activity, components, density
from wardlight.profiles.activity import COMMANDS, USER_KEY
from wardlight.profiles.models import COMPONENTS, DENSITY, ModelTable, train_models
from wardlight.session import materialize, meanwhile, new_scratch_path
from wardlight.sources.inputs import load

TRAINING_END = utc("2024-03-09")


def _load_training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.build_vectors_from_lines(
        load(spark, data_dir, "hdfs_audit_log"), end=TRAINING_END
    )


def _split_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    vectors = materialize(activity_features(spark, data_dir))
    is_training = in_range("period_start", None, TRAINING_END)
    return vectors.filter(is_training), vectors.filter(~is_training)


def _write_model_table(spark: SparkSession, data_dir: str) -> str:
    _, source, models_path = create_batch_job_args(spark, data_dir, "hdfs_audit_log")
    profiles.train_user_profiles(spark, source, models_path, TRAINING_END)
    return models_path


def _column_for_algorithm(algorithm: str, column: str) -> Column:
    return F.when(F.col("algorithm") == algorithm, F.col(column))


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors of thirteen command counts per user and active minute."""
    return activity.build_vectors_from_lines(load(spark, data_dir, "hdfs_audit_log"))


def profile_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training mean, standard deviation, share and rank per user and command."""
    return activity.compute_command_statistics(
        activity.compute_user_baselines(_load_training_vectors(spark, data_dir))
    )


def profile_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each training vector using its user's means and standard deviations."""
    vectors = materialize(_load_training_vectors(spark, data_dir))
    joined = vectors.join(activity.compute_user_baselines(vectors), USER_KEY)
    return joined.select(
        *USER_KEY, "period_start", activity.z_scores().alias("z_scores")
    )


def density_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a density model per user and return its thresholds."""
    vectors = materialize(_load_training_vectors(spark, data_dir))
    models = density.train_density_models(
        vectors, activity.compute_user_baselines(vectors)
    )
    return models.select(*USER_KEY, "periods", *density.THRESHOLD_COLUMNS)


def density_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test-set minute with the user's density model, skipping users without one."""
    train_df, test_df = _split_train_test(spark, data_dir)
    models = density.train_density_models(
        train_df, materialize(activity.compute_user_baselines(train_df))
    )
    predictions = density.density_verdict(test_df.join(models, USER_KEY))
    return predictions.select(
        *USER_KEY, "period_start", "log_density", "breach", "anomaly", "blamed_cmd"
    )


def pca_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's principal components and the maximum training distance along each."""
    vectors = materialize(_load_training_vectors(spark, data_dir))
    models = components.train_pca_models(
        vectors, activity.compute_user_baselines(vectors), len(COMMANDS)
    )
    return components.explode_components(models)


def pca_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test-set minute with the user's PCA model, skipping users without one."""
    train_df, test_df = _split_train_test(spark, data_dir)
    models = components.train_pca_models(
        train_df, activity.compute_user_baselines(train_df), len(COMMANDS)
    )
    predictions = components.component_verdict(test_df.join(models, USER_KEY))
    return predictions.select(
        *USER_KEY, "period_start", "breach", "anomaly", "blamed_cmd"
    )


def user_profile_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train density and PCA models per user and read them back from the model table."""
    _, source, output_dir = create_batch_job_args(spark, data_dir, "hdfs_audit_log")
    models = profiles.train_user_profiles(
        spark, source, f"{output_dir}/models", TRAINING_END, output=output_dir
    )
    summary_columns = ["periods", "means", "stddevs", "min_log_density", "dimension"]
    return models.select(*USER_KEY, "algorithm", "version", *summary_columns)


def model_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest density model after retraining every two days, with one rerun."""
    vectors = materialize(activity_features(spark, data_dir))
    table = ModelTable(spark, new_scratch_path(spark, "models"))
    for cutoff in map(utc, ["2024-03-06", "2024-03-08", "2024-03-10", "2024-03-08"]):
        recent_vectors = vectors.filter(
            in_range("period_start", cutoff - 2 * DAY, cutoff)
        )
        table.store(train_models(recent_vectors, algorithms=[DENSITY]), cutoff)
    model_key = [*USER_KEY, "algorithm"]
    version_counts = (
        table.all_versions().groupBy(model_key).agg(F.count("*").alias("version_count"))
    )
    latest_models = table.newest().join(version_counts, model_key)
    return latest_models.select(
        *model_key, "version", "version_count", "periods", "min_log_density"
    )


def user_profile_stream_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed minute with the density and PCA models, for users that have them."""
    models_path = _write_model_table(spark, data_dir)
    runner = create_stream_run(spark, data_dir, "hdfs_audit_log")
    predictions = profiles.detect_anomalies_in_stream(runner, models_path, TRAINING_END)
    return predictions.groupBy(*USER_KEY, "period_start").agg(
        F.max(_column_for_algorithm(DENSITY, "anomaly")).alias("density_alert"),
        F.max(_column_for_algorithm(DENSITY, "blamed_cmd")).alias("density_cmd"),
        F.max(_column_for_algorithm(COMPONENTS, "anomaly")).alias("pca_alert"),
        F.max(_column_for_algorithm(COMPONENTS, "blamed_cmd")).alias("pca_cmd"),
    )


def user_profile_batch_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per user in the published activity vectors."""
    _, source, output_dir = create_batch_job_args(spark, data_dir, "hdfs_audit_log")
    with meanwhile(
        spark,
        lambda: profiles.publish_activity(spark, source, output_dir, TRAINING_END),
    ):
        models_path = _write_model_table(spark, data_dir)
    predictions = profiles.detect_anomalies_in_batch(
        spark, f"{output_dir}/activity", models_path, output_dir
    )
    is_density_anomaly = _column_for_algorithm(DENSITY, "anomaly")
    return predictions.groupBy(*USER_KEY).agg(
        F.count_distinct("period_start").alias("periods"),
        (F.count("algorithm") > 0).alias("has_model"),
        F.count_if(is_density_anomaly).alias("density_alerts"),
        F.count_if(_column_for_algorithm(COMPONENTS, "anomaly")).alias("pca_alerts"),
        F.min(F.when(is_density_anomaly, F.col("period_start"))).alias(
            "first_density_alert"
        ),
    )

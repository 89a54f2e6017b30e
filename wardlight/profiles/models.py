"""Training, storage and scoring for all anomaly models, backed by a single table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.ranking import latest_per_key
from wardlight.operators.unions import union_with_source_name
from wardlight.policies.delivery import render_alerts
from wardlight.profiles.activity import COMMANDS, USER_KEY, compute_user_baselines
from wardlight.profiles.components import component_verdict, train_pca_models
from wardlight.profiles.density import (
    THRESHOLD_COLUMNS,
    density_verdict,
    train_density_models,
)
from wardlight.session import materialize
from wardlight.sources.tables import SnapshotTable

# Algorithm names as stored in the model table.
DENSITY, COMPONENTS = "DE", "EigenDecomposition"
ALGORITHMS = (DENSITY, COMPONENTS)

# Algorithm-specific columns, which are null for the other algorithm's models.
_MODEL_PARAMETER_TYPES = {
    **dict.fromkeys(THRESHOLD_COLUMNS, "double"),
    "dimension": "int",
    "components": """array<struct<
        eigenvalue double, loadings array<double>, leading int, max_distance double>>""",
}


def train_models(
    vectors: DataFrame,
    commands: Sequence[str] = COMMANDS,
    algorithms: Sequence[str] = ALGORITHMS,
) -> DataFrame:
    """Train one self-contained model per user and algorithm. ``vectors`` is read multiple times."""
    baselines = materialize(compute_user_baselines(vectors, commands))
    trainers = {
        DENSITY: lambda: train_density_models(vectors, baselines),
        COMPONENTS: lambda: train_pca_models(vectors, baselines, len(commands)),
    }
    models = union_with_source_name(
        {name: trainers[name]() for name in algorithms}, "algorithm"
    )
    parameters = [
        (F.col(name) if name in models.columns else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in _MODEL_PARAMETER_TYPES.items()
    ]
    return models.select("algorithm", *baselines.columns, *parameters)


def score_vectors(vectors: DataFrame, models: DataFrame) -> DataFrame:
    """Score each vector against each of its user's models; users without a model are dropped."""
    scorers = {DENSITY: density_verdict, COMPONENTS: component_verdict}
    version_columns = ["version"] if "version" in models.columns else []

    def score(algorithm: str) -> DataFrame:
        joined_df = vectors.join(
            models.filter(F.col("algorithm") == algorithm), USER_KEY
        )
        scored_df = scorers[algorithm](joined_df)
        return scored_df.select(
            *USER_KEY, "period_start", *version_columns, "anomaly", "blamed_cmd"
        )

    return union_with_source_name(
        {algorithm: score(algorithm) for algorithm in scorers}, "algorithm"
    )


def anomaly_alerts(verdicts: DataFrame) -> DataFrame:
    """Convert detected anomalies to alert records, using the algorithm name as ``policy_id``."""
    anomalies = verdicts.filter("anomaly").drop("anomaly")
    hits = anomalies.withColumns(
        {"policy_id": F.col("algorithm"), "ts": F.col("period_start")}
    )
    return render_alerts(hits, "user_profile", ["user_name", "blamed_cmd"])


class ModelTable:
    """Versioned model store. A version is the end of the training period in epoch milliseconds."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(
            spark, path, [*USER_KEY, "algorithm", "version"], "trained_until"
        )

    def store(self, models: DataFrame, trained_until: datetime) -> None:
        """Upsert a training run's models. A rerun overwrites only that run's models."""
        training_end = F.lit(trained_until)
        self._table.upsert(
            models.withColumns(
                {"version": F.unix_millis(training_end), "trained_until": training_end}
            )
        )

    def all_versions(self) -> DataFrame:
        """Return all stored model versions."""
        return self._table.read()

    def newest(self) -> DataFrame:
        """Return the latest version per user and algorithm; inactive users keep an older model."""
        return latest_per_key(
            self.all_versions(), [*USER_KEY, "algorithm"], ["version"]
        )

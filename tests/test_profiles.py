"""Tests for user profile models against a NumPy reference implementation and held-out activity."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from tests.samples import audit, message
from tests.support import (
    at,
    data_dir,
    append_parquet_file,
    make_df,
    rows,
    run_duckdb_query,
    collect_tuples,
)
from wardlight.jobs import profiles
from wardlight.plans.profiles import queries
from wardlight.plans.specifications import load_specification
from wardlight.profiles.activity import COMMANDS, VECTOR_SCHEMA
from wardlight.profiles.models import (
    COMPONENTS,
    DENSITY,
    ModelTable,
    score_vectors,
    train_models,
)
from wardlight.sources.tables import ChangeLog, SnapshotTable


class ReferenceComponentModel:
    """NumPy reference implementation of the PCA model for a single user."""

    def __init__(self, vectors):
        counts = np.array(vectors)
        self.means = counts.mean(axis=0)
        self.stddevs = counts.std(axis=0, ddof=min(len(counts) - 1, 1))
        self.varies = self.stddevs > 0.001
        z_scores = self.standardise(counts)
        _, singular_values, eigenvectors = np.linalg.svd(z_scores, full_matrices=False)
        eigenvalues = singular_values**2 / max(len(counts) - 1, 1)
        self.eigenvalues = eigenvalues[eigenvalues > 1e-9]
        self.is_tied = bool((np.abs(np.diff(self.eigenvalues)) <= 1e-6).any())
        raw_loadings = [
            v * np.sqrt(eigenvalue)
            for v, eigenvalue in zip(eigenvectors, self.eigenvalues)
        ]
        self.leading = [
            np.flatnonzero(abs(p) >= abs(p).max() - 1e-9)[0] for p in raw_loadings
        ]
        self.loadings = [
            p * np.sign(p[index]) for p, index in zip(raw_loadings, self.leading)
        ]
        self.limits = [distance.max() for distance in self.distances(counts)]
        cumulative_variance_ratio = np.cumsum(self.eigenvalues) / max(
            self.eigenvalues.sum(), 1e-9
        )
        self.dimension = int((cumulative_variance_ratio < 0.99).sum()) + bool(
            len(cumulative_variance_ratio)
        )

    def standardise(self, counts):
        return np.where(
            self.varies,
            (counts - self.means) / np.where(self.varies, self.stddevs, 1),
            0,
        )

    def distances(self, counts):
        return [
            np.linalg.norm(p) * abs(self.standardise(counts) @ p - 1)
            for p in self.loadings
        ]

    def blame(self, vector):
        """Return the command an anomaly is attributed to, if any, and a breach flag.

        A breach is a near-constant feature exceeding its training mean. Return None if
        there is no breach and tied eigenvalues make the attribution ambiguous.
        """
        breach_indices = np.flatnonzero(~self.varies & (np.array(vector) > self.means))
        if len(breach_indices):
            return COMMANDS[breach_indices[-1]], True
        exceeded_indices = np.flatnonzero(
            np.array(self.distances(np.array(vector))) - self.limits > 1e-6
        )
        blamed_cmd = (
            COMMANDS[self.leading[exceeded_indices[-1]]]
            if len(exceeded_indices)
            else None
        )
        return None if self.is_tied else (blamed_cmd, False)


def user(row):
    return row["site"], row["user_name"]


def user_period_key(row):
    return *user(row), row["period_start"]


@pytest.fixture(scope="module")
def samples():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def vectors(samples):
    return run_duckdb_query(load_specification("activity_features"), samples)


@pytest.fixture(scope="module")
def models(vectors):
    training_vectors_by_user = defaultdict(list)
    for row in vectors:
        if row["period_start"] < queries.TRAINING_END:
            training_vectors_by_user[user(row)].append(row["features"])
    return {
        key: ReferenceComponentModel(counts)
        for key, counts in training_vectors_by_user.items()
    }


@pytest.fixture(scope="module")
def blames(vectors, models):
    held_out_rows = [
        row for row in vectors if row["period_start"] >= queries.TRAINING_END
    ]
    return {
        user_period_key(row): models[user(row)].blame(row["features"])
        for row in held_out_rows
        if user(row) in models
    }


@pytest.fixture(scope="module")
def density_verdicts(samples):
    return {
        user_period_key(row): row
        for row in run_duckdb_query(load_specification("density_model_score"), samples)
    }


def test_pca_components_match_reference(spark, samples, models):
    actual = rows(queries.pca_model_train(spark, samples))
    assert len(actual) == sum(len(model.eigenvalues) for model in models.values())
    for row in actual:
        model, index = models[user(row)], row["component"] - 1
        assert row["eigenvalue"] == pytest.approx(model.eigenvalues[index], abs=1e-9)
        assert row["dimension"] == model.dimension
        if not model.is_tied:
            assert row["loadings"] == pytest.approx(model.loadings[index], abs=1e-9)
            assert row["max_distance"] == pytest.approx(model.limits[index], abs=1e-9)


def test_pca_scores_match_reference(spark, samples, blames):
    actual = {
        user_period_key(row): row
        for row in rows(queries.pca_model_score(spark, samples))
    }
    assert actual.keys() == blames.keys()
    for key, row in actual.items():
        assert blames[key] in (None, (row["blamed_cmd"], row["breach"]))
        assert row["anomaly"] == (row["blamed_cmd"] is not None)


def test_stored_models_match_reference(spark, samples, models):
    density_models = {
        user(row): row
        for row in run_duckdb_query(load_specification("density_model_train"), samples)
    }
    actual = rows(queries.user_profile_training(spark, samples))
    assert len(actual) == 2 * len(models)
    for row in actual:
        pca_model = models[user(row)]
        density_model = density_models[user(row)]
        assert row["periods"] == density_model["periods"]
        assert row["means"] + row["stddevs"] == pytest.approx(
            [*pca_model.means, *pca_model.stddevs]
        )
        expected_by_algorithm = {
            DENSITY: (density_model["min_log_density"], None),
            COMPONENTS: (None, pca_model.dimension),
        }
        assert (row["min_log_density"], row["dimension"]) == pytest.approx(
            expected_by_algorithm[row["algorithm"]]
        )


def test_stream_detection_matches_reference(spark, samples, blames, density_verdicts):
    actual = {
        user_period_key(row): row
        for row in rows(queries.user_profile_stream_detection(spark, samples))
    }
    assert actual.keys() == blames.keys()
    for key, row in actual.items():
        expected_density = density_verdicts[key]
        assert (row["density_alert"], row["density_cmd"]) == (
            expected_density["anomaly"],
            expected_density["blamed_cmd"],
        )
        assert blames[key] is None or blames[key][0] == row["pca_cmd"]
        assert row["pca_alert"] == (row["pca_cmd"] is not None)


def test_batch_detection_matches_reference(
    spark, samples, vectors, models, blames, density_verdicts
):
    period_keys_by_user = defaultdict(list)
    for row in vectors:
        if row["period_start"] >= queries.TRAINING_END:
            period_keys_by_user[user(row)].append(user_period_key(row))
    actual = rows(queries.user_profile_batch_detection(spark, samples))
    assert len(actual) == len(period_keys_by_user)
    for row in actual:
        scored_keys = [key for key in period_keys_by_user[user(row)] if key in blames]
        anomalous_periods = [
            key[2] for key in scored_keys if density_verdicts[key]["anomaly"]
        ]
        assert (row["periods"], row["has_model"]) == (
            len(period_keys_by_user[user(row)]),
            user(row) in models,
        )
        assert (row["density_alerts"], row["first_density_alert"]) == (
            len(anomalous_periods),
            min(anomalous_periods, default=None),
        )
        if all(blames[key] for key in scored_keys):
            assert row["pca_alerts"] == sum(
                blames[key][0] is not None for key in scored_keys
            )


def test_both_models_distinguish_attacks_from_held_out_normal_activity(spark):
    rng = np.random.default_rng(5)
    commands = ["open", "list", "delete"]

    def make_activity_df(counts):
        activity_rows = [
            ("north", "ana", at(minutes=n), features)
            for n, features in enumerate(counts.astype(float).tolist())
        ]
        return make_df(spark, VECTOR_SCHEMA, activity_rows)

    def compute_alert_rates(counts):
        predictions = collect_tuples(
            score_vectors(make_activity_df(counts), trained_models),
            "algorithm",
            "anomaly",
        )
        return [
            np.mean(
                [is_anomaly for name, is_anomaly in predictions if name == algorithm]
            )
            for algorithm in (DENSITY, COMPONENTS)
        ]

    trained_models = train_models(
        make_activity_df(rng.poisson([30, 10, 2], (500, 3))), commands
    ).checkpoint()
    assert max(compute_alert_rates(rng.poisson([30, 10, 2], (300, 3)))) < 0.03
    assert min(compute_alert_rates(rng.poisson([30, 10, 25], (300, 3)))) > 0.97


def test_retraining_is_idempotent_and_late_event_triggers_anomaly(spark, run, tmp_path):
    history = [audit(n, at(minutes=n), "open", "/a") for n in range(3)] + [
        message(9, "cut")
    ]
    source_path = append_parquet_file(tmp_path / "history", "hdfs_audit_log", history)
    models_path = str(tmp_path / "models")
    for _ in range(2):
        profiles.train_user_profiles(
            spark,
            source_path,
            models_path,
            at(days=1),
            output=str(tmp_path),
            commands=["open"],
        )
    assert collect_tuples(
        ModelTable(spark, models_path).all_versions(), "algorithm", "dimension"
    ) == [
        (DENSITY, None),
        (COMPONENTS, 0),
    ]
    assert collect_tuples(
        SnapshotTable.open(spark, f"{tmp_path}/skipped_lines").read()
    ) == [("unreadable_time", 1)]

    for line_id, expected in [(10, []), (11, [("open",), ("open",)])]:
        lines = [
            audit(line_id, at(days=2), "open", "/a"),
            audit(12, at(days=2), "open", "/a", user="new"),
        ]
        append_parquet_file(Path(run.input), "hdfs_audit_log", lines)
        profiles.detect_anomalies_in_stream(run, models_path, commands=["open"])
        assert (
            collect_tuples(
                ChangeLog.open(spark, f"{run.output}/alerts").read(), "blamed_cmd"
            )
            == expected
        )

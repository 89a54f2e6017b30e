"""The principal-component model: how a user's commands vary together."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.binding import with_columns_evaluated_once
from wardlight.functions.numbers import array_sum
from wardlight.profiles.activity import (
    LOW_VARIANCE_THRESHOLD,
    USER_KEY,
    low_variance_outlier_commands,
    z_scores,
)
from wardlight.session import materialize

EXPLAINED_VARIANCE = 0.99

# Smaller eigenvalues and differences between loadings are floating-point noise.
_NOISE_TOLERANCE = 1e-9
_DISTANCE_TOLERANCE = 1e-6


def _eigendecompose(triangles: pa.Array, size: int) -> pa.Array:
    """Per covariance matrix, given as its upper triangle, the components by falling eigenvalue."""
    rows, columns = np.triu_indices(size)
    matrices = np.zeros((len(triangles), size, size))
    matrices[:, rows, columns] = triangles.flatten().to_numpy().reshape(-1, len(rows))
    values, vectors = np.linalg.eigh(matrices, UPLO="U")
    values = values[:, ::-1]
    vectors = vectors.transpose(0, 2, 1)[:, ::-1]

    varies = matrices.diagonal(axis1=1, axis2=2)[:, None, :] > 0
    loadings = vectors * np.sqrt(values.clip(min=0))[:, :, None]
    # Distances depend on an eigenvector's arbitrary sign, so the leading entry is made positive.
    sizes = np.abs(loadings)
    leading = (sizes >= sizes.max(axis=2, keepdims=True) - _NOISE_TOLERANCE).argmax(
        axis=2
    )
    signs = np.sign(np.take_along_axis(loadings, leading[:, :, None], axis=2))
    loadings = np.where(varies, loadings * signs, 0.0)

    kept = values > _NOISE_TOLERANCE
    components = pa.StructArray.from_arrays(
        [
            pa.array(values[kept]),
            pa.array(loadings[kept].tolist(), pa.list_(pa.float64())),
            pa.array(leading[kept], pa.int32()),
        ],
        ["eigenvalue", "loadings", "leading"],
    )
    offsets = np.concatenate([[0], kept.sum(axis=1).cumsum()])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), components)


def _component_distance(component: Column) -> Column:
    """How far the standardised vector ``z`` lies along a component."""
    projection = array_sum(
        F.zip_with(component["loadings"], "z", lambda weight, z: weight * z)
    )
    return F.sqrt(component["eigenvalue"]) * F.abs(projection - 1)


def _num_principal_components(eigenvalues: Column) -> Column:
    """The fewest leading eigenvalues that explain enough of the variance."""
    enough = EXPLAINED_VARIANCE * array_sum(eigenvalues) - _NOISE_TOLERANCE
    return F.size(
        F.filter(
            eigenvalues, lambda _, i: array_sum(F.slice(eigenvalues, 1, i)) < enough
        )
    )


def train_pca_models(
    vectors: DataFrame, user_habits: DataFrame, size: int
) -> DataFrame:
    """The habits of each user, with their ``components`` and ``dimension``.

    Covariances of the ``size`` features are summed by partial aggregation, so Python sees one small
    matrix per user and never their vectors.
    """

    def standardised(models: DataFrame) -> DataFrame:
        return with_columns_evaluated_once(
            vectors.join(models, USER_KEY), z=z_scores(LOW_VARIANCE_THRESHOLD)
        )

    @F.arrow_udf(
        "array<struct<eigenvalue double, loadings array<double>, leading int>>"
    )
    def decompose(triangles: pa.Array) -> pa.Array:
        return _eigendecompose(triangles, size)

    pairs = combinations_with_replacement(range(size), 2)
    products = F.array(*(F.expr(f"sum(z[{i}] * z[{j}])") for i, j in pairs))
    sums = standardised(user_habits).groupBy(*USER_KEY).agg(products.alias("sums"))
    degrees_of_freedom = F.greatest(F.col("periods") - 1, F.lit(1))
    covariances = F.transform("sums", lambda total: total / degrees_of_freedom)
    fitted = materialize(
        user_habits.join(sums, USER_KEY)
        .withColumn("components", decompose(covariances))
        .drop("sums")
    )

    distances = with_columns_evaluated_once(
        standardised(fitted), distances=F.transform("components", _component_distance)
    )
    furthest = F.array(*(F.max(F.get("distances", index)) for index in range(size)))
    limits = distances.groupBy(*USER_KEY).agg(furthest.alias("furthest"))
    components = F.transform(
        "components",
        lambda item, index: item.withField("max_distance", F.get("furthest", index)),
    )
    return fitted.join(limits, USER_KEY).select(
        *user_habits.columns,
        components.alias("components"),
        _num_principal_components(F.col("components.eigenvalue")).alias("dimension"),
    )


def explode_components(models: DataFrame) -> DataFrame:
    """One row per user and component, numbered from 1."""
    listed = models.select(*USER_KEY, "dimension", F.posexplode("components"))
    return listed.select(
        *USER_KEY,
        (F.col("pos") + 1).alias("component"),
        "col.eigenvalue",
        "col.loadings",
        "col.max_distance",
        "dimension",
    )


def component_verdict(scored: DataFrame) -> DataFrame:
    """Judge vectors that are joined with their user's model.

    A vector is an ``anomaly`` if it has a ``breach`` or lies further along a component than all of
    training. ``blamed_cmd`` is the last breaching command, else the command that leads the last
    exceeded component.
    """

    def is_exceeded(component: Column) -> Column:
        return (
            _component_distance(component) - component["max_distance"]
            > _DISTANCE_TOLERANCE
        )

    last = F.lit(-1)
    judged = with_columns_evaluated_once(scored, z=z_scores(LOW_VARIANCE_THRESHOLD))
    judged = with_columns_evaluated_once(
        judged,
        _breaching=F.try_element_at(low_variance_outlier_commands(), last),
        _leading=F.try_element_at(F.filter("components", is_exceeded), last)["leading"],
    )
    blamed = F.coalesce("_breaching", F.get("commands", "_leading"))
    return judged.select(
        *scored.columns,
        F.col("_breaching").isNotNull().alias("breach"),
        blamed.isNotNull().alias("anomaly"),
        blamed.alias("blamed_cmd"),
    )

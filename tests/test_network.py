"""Tests for the network's numerical routines and sharded training."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from gameform.models.network import (
    FLUSH_STEPS,
    UPDATE_CHUNK_SIZE,
    Adam,
    Backpropagation,
    Dropout,
    Network,
)
from gameform.models.scoring import prediction
from gameform.operators.frames import create_small_dataframe
from gameform.operators.sampling import with_split


@pytest.fixture(scope="module")
def curved(spark):
    """Return a dataset whose label is a nonlinear function of the features."""
    a, b = np.random.default_rng(0).random((2, 4000))
    table = pa.table({"id": np.arange(4000), "a": a, "b": b, "label": 8 * abs(a - b)})
    return with_split(spark.createDataFrame(table), ["id"])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    widths = (3, 6, 4, 1)
    weights = rng.normal(size=Network.fresh(widths, 0).weights.size)
    inputs = rng.normal(size=(8, 3))
    labels = rng.normal(size=8)

    def loss_and_gradient(params):
        backprop = Backpropagation(
            Network(widths, params), 8, Dropout(0.2, 48, np.random.default_rng(2))
        )
        return backprop.run(inputs, labels), backprop.gradient

    _, gradient = loss_and_gradient(weights)
    numerical_gradient = [
        (loss_and_gradient(weights + delta)[0] - loss_and_gradient(weights - delta)[0])
        / 2e-6
        for delta in np.eye(len(weights)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, rel=1e-5, abs=1e-6)


@pytest.mark.parametrize(
    ("steps", "size"), [(20, 5), (FLUSH_STEPS + 5, UPDATE_CHUNK_SIZE + 5)]
)
def test_adam_matches_reference_implementation(steps, size):
    weights, expected, m, v = np.zeros((4, size))
    optimiser = Adam(0.01, np.zeros((2, size)), 0)
    for step, gradient in enumerate(
        np.random.default_rng(3).normal(size=(steps, size)), 1
    ):
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        expected -= 0.01 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
        optimiser.step(weights, gradient.copy())
    assert weights == pytest.approx(expected)


def test_dead_unit_moments_decay_to_zero_without_becoming_subnormal():
    optimiser = Adam(0.01, np.array([[1.0], [1e-27]], np.float32), steps=0.5)
    for _ in range(3000):
        optimiser.step(*np.zeros((2, 1), np.float32))
        assert (
            optimiser.moments[optimiser.moments != 0] >= np.finfo(np.float32).tiny
        ).all()
    assert not optimiser.moments.any()


def test_dropout_zeroes_units_at_configured_rate_and_preserves_mean():
    dropout = Dropout(0.2, 32 * 512, np.random.default_rng(4))
    masks = np.array([dropout.mask((32, 512)) for _ in range(50)])
    assert ((masks == 0).mean(), masks.mean()) == pytest.approx((0.2, 1), abs=0.01)
    assert (masks == 0).mean(axis=(0, 1)) == pytest.approx(0.2, abs=0.05)


def test_scoring_returns_null_for_missing_inputs(spark):
    network = Network((2, 1), np.array([1.0, 10.0, -100.0]))
    df = create_small_dataframe(
        spark, [([1.0, 2.0],), (None,), ([None, 2.0],)], "x array<double>"
    )
    predictions = df.coalesce(1).select(prediction(spark, network, "x")).collect()
    assert [value for (value,) in predictions] == [-79, None, None]

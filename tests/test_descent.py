"""Tests that training and scoring skip inactive units and still match the full network."""

import tracemalloc

import numpy as np
import pytest

from gameform.models import network as arithmetic
from gameform.models.network import Adam, Dropout, Network

WIDTHS = (2, 200, 160, 8, 1)
BATCH = 8


def make_half_inactive_network():
    """Build a network where every other wide-layer unit activates only if the second input exceeds ~1."""
    network = Network(WIDTHS, Network.fresh(WIDTHS, 0).weights.astype(float))
    first_layer, second_layer, *_ = network.blocks()
    first_layer[1:, ::2] = [[1], [-1.2]]
    second_layer[:-1:2, ::2], second_layer[-1, ::2] = 1, -20
    return network


def make_batches(num_batches, seed, second_input_offset=0.0):
    batches = np.random.default_rng(seed).random((num_batches, BATCH, 3)) * [1, 0.5, 1]
    return [(batch[:, :2] + [0, second_input_offset], batch[:, 2]) for batch in batches]


def make_optimiser_and_dropout(network):
    optimiser = Adam(1e-4, np.zeros((2, len(network.weights))), steps=0.5)
    return optimiser, Dropout(0.2, BATCH * max(WIDTHS), np.random.default_rng(1))


@pytest.fixture
def updated(monkeypatch):
    """Record the number of weights passed to each `Adam.step` call."""
    weight_counts, original_step = [], Adam.step

    def step_spy(optimiser, weights, gradient):
        weight_counts.append(len(weights))
        original_step(optimiser, weights, gradient)

    monkeypatch.setattr(Adam, "step", step_spy)
    return weight_counts


def test_scoring_skips_inactive_units(monkeypatch):
    network = make_half_inactive_network()
    inputs = activations = np.random.default_rng(5).random((300, 2)) / 2
    for kernel, bias in network.layers():
        expected = activations @ kernel + bias
        activations = np.maximum(expected, 0)

    shapes, original_matmul = [], np.matmul

    def matmul_spy(left, right, out):
        shapes.append(left.shape)
        return original_matmul(left, right, out=out)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    assert network.predict(inputs) == pytest.approx(expected[:, 0], rel=1e-9)
    assert shapes and all(inner_dim <= WIDTHS[1] / 2 + 1 for _, inner_dim in shapes)


def test_nan_input_does_not_affect_other_predictions():
    network = make_half_inactive_network()
    inputs = np.array([[0.3, 0.1], [np.nan, 0.1]])
    valid_output, nan_output = network.predict(inputs)
    assert np.isnan(nan_output) and valid_output == pytest.approx(
        network.predict(inputs[:1])[0]
    )


def make_mostly_linear_network():
    """Build a network where 3 in 4 first-layer units are active for all inputs between 0 and 1."""
    network = Network(WIDTHS, Network.fresh(WIDTHS, 0).weights.astype(float))
    first_layer, second_layer, *_ = network.blocks()
    first_layer[-1, np.arange(WIDTHS[1]) % 4 > 0] = 1
    second_layer[-1] = np.linspace(-1, 1, WIDTHS[2])
    return network


def test_scoring_folds_always_active_units_into_next_layer(monkeypatch):
    network = make_mostly_linear_network()
    inputs = activations = np.random.default_rng(12).random(
        (2 * arithmetic.SCORING_BATCH_SIZE, 2)
    )
    for kernel, bias in network.layers():
        expected = activations @ kernel + bias
        activations = np.maximum(expected, 0)

    shapes, original_matmul = [], np.matmul

    def matmul_spy(left, right, out):
        shapes.append(left.shape)
        return original_matmul(left, right, out=out)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    assert network.predict(inputs) == pytest.approx(expected[:, 0], rel=1e-9)
    assert (
        max(inner_dim for units, inner_dim in shapes if units == WIDTHS[2])
        <= WIDTHS[1] / 4 + 3
    )


@pytest.mark.parametrize("odd", [np.nan, np.inf, -50.0])
def test_batch_with_outlier_or_non_finite_input_matches_per_row_scoring(odd):
    network = make_mostly_linear_network()
    inputs = np.random.default_rng(13).random((arithmetic.SCORING_BATCH_SIZE, 2))
    inputs[7, 0] = odd
    with np.errstate(invalid="ignore"):
        expected = np.concatenate([network.predict([row]) for row in inputs])
        assert network.predict(inputs) == pytest.approx(expected, rel=1e-9, nan_ok=True)

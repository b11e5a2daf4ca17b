"""Compare the multilayer perceptron's loss and gradients with a reference implementation."""

import numpy as np
import pytest

from tabpodium.models import perceptron
from tabpodium.models.perceptron import HIDDEN_UNITS


def compute_reference_loss_and_gradients(weights, labels, columns):
    ones = np.ones(len(labels))
    inputs = np.vstack([columns, ones])
    hidden_weights = weights[: len(inputs) * HIDDEN_UNITS].reshape(-1, HIDDEN_UNITS)
    output_weights = weights[hidden_weights.size :].reshape(HIDDEN_UNITS + 1, -1)
    hidden = np.vstack([np.exp(-np.logaddexp(0, -hidden_weights.T @ inputs)), ones])
    probs = np.exp(output_weights.T @ hidden)
    probs /= probs.sum(axis=0)
    one_hot = np.arange(len(probs))[:, None] == labels
    output_delta = probs - one_hot
    hidden_delta = (output_weights @ output_delta * hidden * (1 - hidden))[:-1]
    return [
        -np.log(probs[one_hot]).sum(),
        *(inputs @ hidden_delta.T).flat,
        *(hidden @ output_delta.T).flat,
    ]


@pytest.mark.parametrize("classes", [1, 2, 5])
@pytest.mark.parametrize("spread", [1, 1e3, 1e18])
def test_loss_and_gradient_match_reference_without_hidden_layer_exp(
    monkeypatch, classes, spread
):
    rng = np.random.default_rng(classes)
    labels = rng.integers(classes, size=2500)
    columns = rng.normal(size=(3, 2500)) * spread
    weights = rng.normal(size=4 * HIDDEN_UNITS + (HIDDEN_UNITS + 1) * classes)
    expected = compute_reference_loss_and_gradients(weights, labels, columns)
    exp_input_sizes = []
    original_exp = np.exp
    monkeypatch.setattr(
        np,
        "exp",
        lambda x, **kwargs: exp_input_sizes.append(x.size) or original_exp(x, **kwargs),
    )
    actual = perceptron._network_loss_and_gradient(
        weights, perceptron._build_tanh_table(), labels, columns
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-10, atol=1e-8)
    assert sum(exp_input_sizes) == classes * len(labels)

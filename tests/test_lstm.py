"""Test the LSTM computations against worked examples and an independent reference implementation."""

import tracemalloc

import numpy as np
import pytest

from seriescast.operators.lstm import Network, NetworkStack, adam_step
from tests import brute_force as bf
from tests import odd_tables

TENSOR_NAMES = ("weight_ih", "weight_hh", "bias_ih", "bias_hh")


def flatten_weights(weights: dict) -> np.ndarray:
    names = [
        f"lstm.{tensor}_l{layer}"
        for layer in range(len(weights) // 4)
        for tensor in TENSOR_NAMES
    ]
    return np.concatenate([weights[name] for name in [*names, "fc.weight", "fc.bias"]])


def random_network(hidden_size: int, num_layers: int) -> tuple[Network, dict]:
    weights = bf.with_arrays(
        odd_tables.make_model("m", 1, hidden_size=hidden_size, num_layers=num_layers)
    )["weights"]
    return (
        Network(hidden_size, num_layers, np.float64).load(flatten_weights(weights)),
        weights,
    )


@pytest.mark.parametrize(
    ("num_layers", "window", "expected"),
    [
        (1, [0, 0.5, 1], 0.564312230),
        (1, [1, 0.5, 0], 0.202019002),
        (2, [0, 0.5, 1], 0.202659388),
    ],
)
def test_forward_pass_matches_worked_example(num_layers, window, expected):
    layer_weights = (
        [0.5, 0.4, 0.9, 0.7] + [0.1, 0.2, -0.3, 0.2] + [0, 0.1, 0, -0.1] + [0, 0, 0, 0]
    )
    network = Network(1, num_layers, np.float64).load(
        np.array(layer_weights * num_layers + [1.5, 0.05])
    )
    assert network.outputs(np.array([window])) == pytest.approx([expected], abs=1e-9)


@pytest.mark.parametrize(
    ("hidden_size", "num_layers"), [(1, 1), (3, 3), (17, 2), (80, 2)]
)
def test_variable_length_windows_are_scored_independently(hidden_size, num_layers):
    network, weights = random_network(hidden_size, num_layers)
    rng = np.random.default_rng(0)
    windows = [rng.normal(size=length) for length in rng.integers(1, 12, size=230)]
    outputs = network.ragged_outputs(
        np.concatenate(windows), np.array([len(window) for window in windows])
    )
    assert outputs == pytest.approx(
        [bf.output(weights, window) for window in windows], abs=1e-10
    )


def test_extreme_inputs_saturate_instead_of_overflowing():
    network, _ = random_network(3, 2)
    assert np.isfinite(network.outputs(np.array([[1e300, -1e300, 0.0]]))).all()


def test_stored_weights_round_trip():
    network, weights = random_network(5, 3)
    assert (network.stored() == flatten_weights(weights)).all()


@pytest.mark.parametrize(
    ("hidden_size", "num_layers", "length"), [(1, 1, 1), (3, 2, 7), (2, 3, 4)]
)
def test_gradient_matches_reference(hidden_size, num_layers, length):
    network, weights = random_network(hidden_size, num_layers)
    rng = np.random.default_rng(1)
    for count in (9, 5, 64):
        windows = rng.random((count, length))
        labels = rng.random(count)
        gradients = Network(hidden_size, num_layers, np.float64)
        loss, gradients.values[:] = network.loss_and_gradient(windows, labels)
        assert loss == pytest.approx(bf.mse_loss(weights, windows, labels), abs=1e-12)
        assert gradients.stored() == pytest.approx(
            flatten_weights(bf.gradient(weights, windows, labels)), abs=1e-12
        )


@pytest.mark.parametrize(("hidden_size", "count"), [(80, 9), (136, 64)])
def test_wide_network_gradient_matches_finite_differences(hidden_size, count):
    rng = np.random.default_rng(2)
    network = Network(hidden_size, 2, np.float64).randomize(rng)
    windows = rng.random((count, 5))
    labels = rng.random(count)
    direction = rng.normal(size=len(network.values)) * 1e-6
    derivative = network.loss_and_gradient(windows, labels)[1] @ direction
    losses = []
    for perturbation in (direction, -2 * direction):
        network.values += perturbation
        losses.append(np.mean((network.outputs(windows) - labels) ** 2))
    assert derivative == pytest.approx((losses[0] - losses[1]) / 2, rel=1e-6)


def test_first_adam_step_updates_weights_by_learning_rate():
    gradient = np.random.default_rng(3).choice([-2.0, 0.0, 0.5], size=70_000)
    values = np.ones_like(gradient)
    adam_step(values, np.zeros((2, len(values))), gradient.copy(), step=1, rate=0.01)
    np.testing.assert_allclose(values, 1 - 0.01 * np.sign(gradient), atol=1e-9)


@pytest.mark.parametrize(
    ("hidden_size", "num_layers", "count"),
    [(1, 1, 1), (3, 3, 7), (8, 2, 64), (16, 2, 64)],
)
def test_stacked_gradients_exactly_match_standalone_networks(
    hidden_size, num_layers, count
):
    rng = np.random.default_rng(4)
    networks = [
        Network(hidden_size, num_layers, np.float32).randomize(rng) for _ in range(5)
    ]
    batches = rng.random((len(networks), count, 8), np.float32)
    stacked_results = NetworkStack(networks[0], len(networks)).losses_and_gradients(
        networks, batches
    )
    for network, batch, (loss, gradient) in zip(
        networks, batches, stacked_results, strict=True
    ):
        expected_loss, expected_gradient = network.loss_and_gradient(
            batch[:, :-1], batch[:, -1]
        )
        assert loss == expected_loss and (gradient == expected_gradient).all()


@pytest.mark.filterwarnings("error")
def test_large_batch_inference_avoids_slow_tanh(monkeypatch):
    network, _ = random_network(16, 2)
    windows = np.vstack(
        [np.random.default_rng(5).normal(size=(99, 3)), [1e300, -1e300, 0.0]]
    )
    unbatched_outputs = [network.outputs(window[None])[0] for window in windows]
    monkeypatch.delattr(np, "tanh")
    assert network.outputs(windows) == pytest.approx(unbatched_outputs, abs=1e-13)


@pytest.mark.parametrize(("count", "length"), [(32, 5), (64, 7)])
def test_training_step_does_not_copy_weights_or_activations(count, length):
    rng = np.random.default_rng(6)
    network = Network(128, 2, np.float32).randomize(rng)
    windows = rng.random((count, length), np.float32)
    labels = rng.random(count, np.float32)
    first_gradient = network.loss_and_gradient(windows, labels)[1].copy()
    tracemalloc.start()
    try:
        _, second_gradient = network.loss_and_gradient(windows, labels)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * network.hidden_size * windows.nbytes
    assert (second_gradient == first_gradient).all()


@pytest.mark.parametrize("hidden_size", [1, 8, 16, 32])
def test_stacked_batches_of_mixed_sizes_exactly_match_standalone_networks(hidden_size):
    rng = np.random.default_rng(7)
    batches = [
        rng.random((count, 8), np.float32) for count in (64, 64, 1, 37, 37, 5, 2, 300)
    ]
    networks = [Network(hidden_size, 2, np.float32).randomize(rng) for _ in batches]
    stack = NetworkStack(networks[0], len(networks) + 1)
    gradients = stack.losses_and_gradients(networks, batches)
    outputs = stack.outputs(networks, [batch[:, :-1] for batch in batches])
    for network, batch, (loss, gradient), output in zip(
        networks, batches, gradients, outputs, strict=True
    ):
        standalone = Network(hidden_size, 2, np.float32).load(network.stored())
        expected_loss, expected_gradient = standalone.loss_and_gradient(
            batch[:, :-1], batch[:, -1]
        )
        assert loss == expected_loss and (gradient == expected_gradient).all()
        assert (output == standalone.outputs(batch[:, :-1])).all()


def mock_cpu_extension(monkeypatch, extension: str) -> None:
    """Patch NumPy to report only the given SIMD extension."""
    monkeypatch.setattr(
        np, "show_config", lambda mode: {"SIMD Extensions": {"found": [extension]}}
    )


def record_matmul_shapes(
    monkeypatch, count: int, length: int
) -> list[tuple[int, int, int, int]]:
    """Return (batch size, rows, inner dimension, columns) for each ``matmul`` call in a 128-unit gradient pass."""
    shapes, original_matmul = [], np.matmul

    def matmul_spy(left, right, out):
        shapes.append((out[..., 0, 0].size, *left.shape[-2:], right.shape[-1]))
        return original_matmul(left, right, out)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    Network(128, 2, np.float32).loss_and_gradient(
        np.ones((count, length)), np.ones(count)
    )
    return shapes


@pytest.mark.parametrize("extension", ["AVX512_SKX", "X86_V4"])
def test_avx512_gradient_uses_small_matmuls_and_skips_zero_state(
    monkeypatch, extension
):
    mock_cpu_extension(monkeypatch, extension)
    shapes = np.array(record_matmul_shapes(monkeypatch, count=64, length=7))
    assert shapes[:, 1:].prod(axis=1).max() <= 100**3
    # There are seven input matmuls for the upper layer and six recurrent matmuls per layer.
    # Each counts three times: forward pass, backward pass and weight gradient.
    assert shapes.prod(axis=1).sum() // (512 * 128 * 64) <= 3 * (7 + 6 + 6) + 2


def test_matmuls_are_not_tiled_without_avx512(monkeypatch):
    mock_cpu_extension(monkeypatch, "AVX2")
    assert {
        count for count, *_ in record_matmul_shapes(monkeypatch, count=64, length=7)
    } == {1}


@pytest.mark.parametrize("extension", ["AVX2", "AVX512_SKX"])
@pytest.mark.parametrize(
    ("hidden_size", "count", "length"),
    [(64, 64, 7), (128, 19, 7), (128, 1, 2), (64, 5, 1)],
)
def test_wide_network_gradient_matches_reference_on_any_cpu(
    monkeypatch, extension, hidden_size, count, length
):
    mock_cpu_extension(monkeypatch, extension)
    network, weights = random_network(hidden_size, 2)
    rng = np.random.default_rng(8)
    gradients = Network(hidden_size, 2, np.float64)
    windows = rng.random((count, length))
    labels = rng.random(count)
    # An optimizer step overwrites the gradient buffer, so the next batch must repopulate all of it.
    network.loss_and_gradient(1 - windows, labels)[1].fill(np.nan)
    _, gradients.values[:] = network.loss_and_gradient(windows, labels)
    for param in weights:
        direction = {
            name: rng.normal(size=len(tensor)) * (name == param)
            for name, tensor in weights.items()
        }
        direction[param] /= np.linalg.norm(direction[param])
        derivative = (
            bf.mse_loss(
                weights | {param: weights[param] + 1e-30j * direction[param]},
                windows,
                labels,
            ).imag
            * 1e30
        )
        assert gradients.stored() @ flatten_weights(direction) == pytest.approx(
            derivative, abs=1e-12
        )

"""The arithmetic that tasks apply to a batch of windows: a stacked LSTM with a linear head, and its gradient.

The equations are those of Hochreiter and Schmidhuber (1997) with the forget gate of Gers et al. (2000). Activations
are laid out as (unit, sample), and each layer is one matrix ``[bias_ih | bias_hh | weight_ih | weight_hh]`` applied
to the column ``[1, 1, x, h]``, so that a time step is a single matrix product. The gates come in the order input,
forget, candidate, output. The weights of a stack of networks have one more axis in front, and their samples lie side by
side in the same activations.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np

from seriescast.operators.grouped import register_pickle_by_value

#: Stacking more networks than this gains little.
MAX_STACK_SIZE = 16

_N_BIASES = 2
# Work is cut into pieces that stay in cache: this many (unit, sample) pairs scored, or parameters updated.
_TILE_CELLS = 8_192
_UPDATE_CHUNK_SIZE = 32_768
_CACHE_LINE_BYTES = 64
# Stacking pays if at least this many networks fit in a tile.
_MIN_STACK_SIZE = 4
# From this many samples on, it pays to copy a matrix into the order in which products read it.
_LARGE_BATCH_SIZE = 64
# From this many (unit, sample) pairs on, the extra calls of ``_tanh_by_exp`` cost less than it saves.
_EXP_MIN_CELLS = 512
# A layer's gradient is summed in strips of this many columns, as long as the left factor that each of them reads
# again has no more bytes than this.
_STRIP_COLUMNS = 64
_STRIP_BYTES = 1 << 20


class Network:
    """A flat parameter vector, with views of it as one matrix per layer and the head's weights and bias."""

    def __init__(
        self,
        hidden_size: int,
        num_layers: int,
        dtype: np.dtype,
        stack: tuple[int, ...] = (),
    ):
        widths = [
            _N_BIASES + (hidden_size if layer else 1) + hidden_size
            for layer in range(num_layers)
        ]
        count = 4 * hidden_size * sum(widths) + hidden_size + 1
        self.hidden_size = hidden_size
        self.values = _aligned_zeros(dtype, *stack, count)
        *layers, self.head = np.split(
            self.values, 4 * hidden_size * np.cumsum(widths), axis=-1
        )
        self.layers = [layer.reshape(*stack, 4 * hidden_size, -1) for layer in layers]
        self._tapes: dict[tuple, _GradientTape] = {}

    def randomize(self, generator: np.random.Generator) -> Network:
        """Draw all weights uniformly from plus or minus one over the root of the hidden size."""
        self.values[:] = generator.uniform(-1, 1, len(self.values)) / math.sqrt(
            self.hidden_size
        )
        return self

    def load(self, stored: np.ndarray) -> Network:
        """Take the weights from the ``tensors`` laid end to end."""
        start = 0
        for tensor in self.tensors():
            tensor[...] = stored[start : start + tensor.size].reshape(tensor.shape)
            start += tensor.size
        return self

    def stored(self) -> np.ndarray:
        """The ``tensors`` laid end to end."""
        return np.concatenate([tensor.ravel() for tensor in self.tensors()])

    def tensors(self) -> list[np.ndarray]:
        """Each layer's ``weight_ih``, ``weight_hh``, ``bias_ih`` and ``bias_hh``, then the head's weight and bias."""
        size = self.hidden_size
        layers = [
            (w[:, _N_BIASES:-size], w[:, -size:], w[:, 0], w[:, 1]) for w in self.layers
        ]
        return [
            *(tensor for layer in layers for tensor in layer),
            self.head[:-1],
            self.head[-1:],
        ]

    def loss_and_gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """A batch's mean squared error and its gradient, in a buffer that the next call may overwrite."""
        squares, gradient = self._tape((len(windows),), windows.shape[1]).run(
            windows, labels
        )
        return float(squares[0]) / len(labels), gradient

    def outputs(self, windows: np.ndarray) -> np.ndarray:
        """The output for each row of a matrix of windows."""
        return self.ragged_outputs(
            windows.ravel(), np.full(len(windows), windows.shape[1])
        )

    def ragged_outputs(self, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The output for each of several non-empty windows, given end to end."""
        starts = np.cumsum(lengths) - lengths
        longest_first = np.argsort(-lengths, kind="stable")
        result = np.empty(len(lengths), self.values.dtype)
        tile_size = _tile_size(self.hidden_size)
        for first in range(0, len(lengths), tile_size):
            tile = longest_first[first : first + tile_size]
            result[tile] = self._tile_outputs(values, starts[tile], lengths[tile])
        return result

    def _tape(self, widths: tuple[int, ...], length: int) -> _GradientTape:
        if (widths, length) not in self._tapes:
            self._tapes[widths, length] = _GradientTape(
                self, _ColumnLayout(widths), length
            )
        return self._tapes[widths, length]

    def _tile_outputs(
        self, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        result, steps, time = np.empty(len(starts)), [None] * len(self.layers), 0
        for length in sorted(set(lengths.tolist())):
            # Windows that have ended drop off the right-hand side.
            starts = starts[: np.count_nonzero(lengths >= length)]
            lanes = _ColumnLayout([len(starts)])
            steps = [
                _TimeStep.in_place(layer, lanes, wider)
                for layer, wider in zip(self.layers, steps)
            ]
            while time < length:
                below = values[starts + time]
                for step in steps:
                    step.below[...] = below
                    below = step.forward(first=time == 0)
                time += 1
            result[: len(starts)] = self.head[:-1] @ steps[-1].hidden + self.head[-1]
        return result


class NetworkStack:
    """Runs up to ``count`` networks of one shape at once, which spares small ones most of NumPy's overhead.

    Their batches may differ in size. Each network meets the same operations as alone, so it gets the same numbers.
    """

    def __init__(self, like: Network, count: int):
        self._all = Network(
            like.hidden_size, len(like.layers), like.values.dtype, (count,)
        )

    @staticmethod
    def capacity(hidden_size: int, batch_size: int) -> int:
        """How many networks are worth stacking."""
        count = _TILE_CELLS // (hidden_size * max(batch_size, _LARGE_BATCH_SIZE))
        return min(count, MAX_STACK_SIZE) if count >= _MIN_STACK_SIZE else 1

    def losses_and_gradients(
        self, networks: list[Network], batches: Sequence[np.ndarray]
    ) -> list[tuple]:
        """``loss_and_gradient`` of each network on its own batch, which has the labels in its last column."""
        known = self._together(networks, batches, self._gradients)
        return [
            (
                known[place]
                if place in known
                else network.loss_and_gradient(batch[:, :-1], batch[:, -1])
            )
            for place, (network, batch) in enumerate(zip(networks, batches))
        ]

    def outputs(
        self, networks: list[Network], windows: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """The ``outputs`` of each network for its own matrix of windows."""
        known = self._together(networks, windows, self._outputs)
        return [
            known[place] if place in known else networks[place].outputs(own)
            for place, own in enumerate(windows)
        ]

    def _together(
        self, networks: list[Network], batches: Sequence[np.ndarray], run: Callable
    ) -> dict:
        """What ``run`` yields for each network that is worth stacking, by its place."""
        # A lone sample makes a product with a vector, whose rounding depends on the layout.
        places = [
            place
            for place, batch in enumerate(batches)
            if 1 < len(batch) <= _tile_size(self._all.hidden_size)
        ]
        if len(places) < 2:
            return {}
        np.stack(
            [networks[place].values for place in places],
            out=self._all.values[: len(places)],
        )
        chosen = [batches[place] for place in places]
        # One network that diverges is no concern of the others.
        with np.errstate(all="ignore"):
            return dict(
                zip(places, run(tuple(map(len, chosen)), np.concatenate(chosen)))
            )

    def _gradients(
        self, widths: tuple[int, ...], samples: np.ndarray
    ) -> Iterator[tuple[float, np.ndarray]]:
        squares, gradients = self._all._tape(widths, samples.shape[1] - 1).run(
            samples[:, :-1], samples[:, -1]
        )
        return (
            (total / width, gradient)
            for width, total, gradient in zip(widths, squares.tolist(), gradients)
        )

    def _outputs(
        self, widths: tuple[int, ...], windows: np.ndarray
    ) -> Iterator[np.ndarray]:
        lanes = _ColumnLayout(widths)
        steps = [_TimeStep.in_place(layer, lanes) for layer in self._all.layers]
        for time, below in enumerate(windows.T):
            for step in steps:
                step.below[...] = below
                below = step.forward(first=time == 0)
        for networks, hidden in lanes.split(steps[-1].hidden):
            yield from _apply_output_heads(
                self._all.head[networks], np.ascontiguousarray(hidden)
            )


class _ColumnLayout:
    """Which columns of the activations belong to which network. Neighbours with equally many share their calls."""

    def __init__(self, widths: Sequence[int]):
        self.width = 0
        self.widest = max(widths)
        self._groups = []
        first = 0
        for width, alike in itertools.groupby(widths):
            count = len(list(alike))
            if width:
                self._groups.append(
                    (
                        slice(first, first + count),
                        slice(self.width, self.width + count * width),
                        width,
                    )
                )
            first = first + count
            self.width = self.width + count * width

    def split(self, *activations: np.ndarray) -> Iterator[tuple]:
        """Each group of networks as a slice, with views of its part of the activations that lead with the network."""
        for networks, columns, width in self._groups:
            parts = (
                whole[..., columns].reshape(*whole.shape[:-1], -1, width)
                for whole in activations
            )
            yield networks, *(
                part.transpose(-2, *range(part.ndim - 2), -1) for part in parts
            )

    def products(
        self,
        factor: np.ndarray,
        result: np.ndarray,
        size: int,
        weights: np.ndarray,
        copy: np.ndarray | None = None,
    ) -> list[tuple]:
        """Arguments of ``matmul`` that apply each network's weights to its columns. Wide lanes read the ``copy``."""
        products = []
        for networks, right, out in self.split(factor, result):
            left = (
                weights if copy is None or right.shape[-1] < _LARGE_BATCH_SIZE else copy
            )
            products.append(
                (
                    _split_into_panels(_ensure_3d(left)[networks], size),
                    right[:, None],
                    _split_into_panels(out, size),
                )
            )
        return products


class _TimeStep:
    """One time step of one layer, as views that are set up once and then run for many batches.

    ``state`` holds the cell that the step starts from, the four gates and the squashed next cell. ``terms`` is room
    for the two terms of the next cell.
    """

    def __init__(
        self,
        layer: np.ndarray,
        lanes: _ColumnLayout,
        column: np.ndarray,
        state: np.ndarray,
        terms: np.ndarray,
        next_cell: np.ndarray,
        hidden: np.ndarray,
    ):
        size = len(hidden)
        self.column = column
        self.below = column[_N_BIASES:-size]
        self.hidden = hidden
        (
            self.cell,
            self.input,
            self.forget,
            self.candidate,
            self.output,
            self.squashed,
        ) = state
        self.gates, self.sigmoids, self.half = (
            state[1:5],
            (state[1:3], self.output),
            np.array(0.5, layer.dtype),
        )
        self.gate_rows = self.gates.reshape(4 * size, -1)
        self.products = lanes.products(column, self.gate_rows, size, layer)
        self.to_terms = (state[:2], state[2:4], terms)
        self.to_next_cell = (*terms, next_cell)
        self.tanh = (
            _tanh_via_exp
            if layer.dtype == np.float64 and hidden.size >= _EXP_MIN_CELLS
            else np.tanh
        )

    @classmethod
    def in_place(
        cls, layer: np.ndarray, lanes: _ColumnLayout, wider: _TimeStep | None = None
    ) -> _TimeStep:
        """A step that overwrites its own state, which starts at zero or as the left part of a ``wider`` step's."""
        size, width = layer.shape[-2] // 4, lanes.width
        column = _allocate_columns(layer.dtype, layer.shape[-1], width)
        state = _aligned_zeros(layer.dtype, 6, size, width)
        if wider:
            column[...], state[0] = wider.column[:, :width], wider.cell[:, :width]
        return cls(layer, lanes, column, state, state[:2], state[0], column[-size:])

    def forward(self, first: bool) -> np.ndarray:
        for weights, column, gates in self.products:
            if first:
                # The state is zero at the first step, so its share of the product is skipped.
                weights = weights[..., : -len(self.hidden)]
                column = column[..., : -len(self.hidden), :]
            np.matmul(weights, column, gates)
        # sigmoid(z) = (tanh(z / 2) + 1) / 2, which cannot overflow.
        for gate in self.sigmoids:
            gate *= self.half
        self.tanh(self.gates, self.gates)
        for gate in self.sigmoids:
            gate *= self.half
            gate += self.half
        np.multiply(*self.to_terms)
        return np.multiply(
            self.output,
            self.tanh(np.add(*self.to_next_cell), self.squashed),
            self.hidden,
        )

    def backward(self, d_hidden: np.ndarray, work: _Workspace) -> None:
        """Turn ``gates`` into the gradient at their pre-activations, and take ``work.d_cell`` one step back."""
        d_cell, (d_input, d_forget, d_candidate, d_output) = (
            work.d_cell,
            work.d_each_gate,
        )
        # The slopes are s(1 - s) and 1 - g * g. Their last factors are applied to all four gates at the end.
        np.multiply(d_hidden, self.hidden, d_output)
        d_cell += np.multiply(d_hidden, self.output, d_hidden)
        d_cell -= np.multiply(d_output, self.squashed, d_hidden)
        np.multiply(
            np.multiply(d_cell, self.input, d_candidate), self.candidate, d_input
        )
        np.multiply(np.multiply(d_cell, self.forget, d_cell), self.cell, d_forget)
        np.square(self.candidate, self.candidate)
        np.subtract(
            work.d_gates, np.multiply(self.gates, work.d_gates, self.gates), self.gates
        )


class _Workspace:
    """Buffers that all steps and layers of a tape use in turn, so that they stay in cache."""

    def __init__(self, top_layer: np.ndarray, width: int, length: int):
        size = top_layer.shape[-2] // 4
        dtype = top_layer.dtype
        self.d_hidden = list(_aligned_zeros(dtype, length, size, width))
        self.d_cell = _aligned_zeros(dtype, size, width)
        self.d_gates = _aligned_zeros(dtype, 4, size, width)
        self.d_each_gate, self.d_earlier = tuple(self.d_gates), self.d_gates[0]
        self.transposed = _aligned_zeros(dtype, top_layer.size)
        self.over_time = [
            _aligned_zeros(dtype, rows * length * width)
            for rows in top_layer.shape[-2:]
        ]


class _LayerTape:
    """One layer's steps over time, and the way back through them."""

    def __init__(
        self,
        network: Network,
        gradient: Network,
        depth: int,
        lanes: _ColumnLayout,
        work: _Workspace,
    ):
        layer = network.layers[depth]
        size = network.hidden_size
        length = len(work.d_hidden)
        columns = _allocate_columns(
            layer.dtype, length + 1, layer.shape[-1], lanes.width
        )
        states = _aligned_zeros(layer.dtype, length + 1, 6, size, lanes.width)
        self.work = work
        self.is_top = depth == len(network.layers) - 1
        self.below = columns[:-1, _N_BIASES:-size]
        self.hidden = columns[1:, -size:]
        self.transposed = layer.swapaxes(-1, -2)
        self.is_wide = lanes.widest >= _LARGE_BATCH_SIZE
        self.copy = _buffer_view_like(work.transposed, self.transposed)

        self.steps, self.ways_back = [], []
        to_earlier = [
            weights[..., -size:, :] for weights in (self.transposed, self.copy)
        ]
        to_below = [
            weights[..., _N_BIASES:-size, :] for weights in (self.transposed, self.copy)
        ]
        for time, hidden in enumerate(self.hidden):
            step = _TimeStep(
                layer,
                lanes,
                columns[time],
                states[time],
                work.d_gates[:2],
                states[time + 1, 0],
                hidden,
            )
            # Nothing comes down to the top layer's earlier steps, so what comes back is all that they get.
            d_earlier = work.d_hidden[time - 1] if self.is_top else work.d_earlier
            products = (
                lanes.products(step.gate_rows, d_earlier, size, *to_earlier)
                if time
                else []
            )
            products += (
                lanes.products(step.gate_rows, work.d_hidden[time], size, *to_below)
                if depth
                else []
            )
            self.steps.append(step)
            self.ways_back.append(products)

        self.sums = []
        factors = states[:-1, 1:5].reshape(length, 4 * size, -1), columns[:-1]
        for networks, *parts in lanes.split(
            *(factor.swapaxes(0, 1) for factor in factors)
        ):
            for result, *own in zip(
                _ensure_3d(gradient.layers[depth])[networks], *parts
            ):
                in_strips = (
                    size % _STRIP_COLUMNS == 0
                    and own[0].nbytes <= _STRIP_BYTES
                    and _has_fast_small_matmul()
                )
                self.sums += (
                    _plan_blocked_gradient_matmul
                    if in_strips
                    else _plan_gradient_matmul
                )(result, own, work.over_time)

    def forward(self, below: np.ndarray) -> np.ndarray:
        self.below[...] = below
        for time, step in enumerate(self.steps):
            step.forward(first=time == 0)
        return self.hidden

    def backward(self) -> None:
        """Turn ``work.d_hidden`` of this layer into the layer's gradient and that of the layer below."""
        work = self.work
        if self.is_wide:
            self.copy[...] = self.transposed
        work.d_cell.fill(0)
        for time in reversed(range(len(self.steps))):
            self.steps[time].backward(work.d_hidden[time], work)
            for product in self.ways_back[time]:
                np.matmul(*product)
            if time and not self.is_top:
                work.d_hidden[time - 1] += work.d_earlier
        # A network's factors are gathered right before their product, which sums over time and samples at once.
        for copies, product in self.sums:
            for room, factor in copies:
                room[...] = factor
            np.matmul(*product)


class _GradientTape:
    """Backpropagation through time for batches of one shape."""

    def __init__(self, network: Network, lanes: _ColumnLayout, length: int):
        size = network.hidden_size
        depths = range(len(network.layers))
        values = network.values
        self.gradient = Network(size, len(depths), values.dtype, values.shape[:-1])
        work = _Workspace(network.layers[-1], lanes.width, length)
        self.layers = [
            _LayerTape(network, self.gradient, depth, lanes, work) for depth in depths
        ]
        self.heads, self.d_heads = np.atleast_2d(network.head, self.gradient.head)
        self.labels, self.squares = _aligned_zeros(
            values.dtype, lanes.width
        ), _aligned_zeros(values.dtype, len(self.heads))
        self.ends = list(
            lanes.split(self.layers[-1].hidden[-1], work.d_hidden[-1], self.labels)
        )

    def run(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each network's sum of squared errors, and the gradient of their mean."""
        below, self.labels[...] = windows.T[:, None], labels
        for layer in self.layers:
            below = layer.forward(below)
        for end in self.ends:
            self._through_head(*end)
        for layer in reversed(self.layers):
            layer.backward()
        return self.squares, self.gradient.values

    def _through_head(
        self,
        networks: slice,
        hidden: np.ndarray,
        d_hidden: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        head = self.heads[networks]
        hidden = np.ascontiguousarray(hidden)
        error = _apply_output_heads(head, hidden) - labels
        d_output = error * (2 / labels.shape[-1])
        self.d_heads[networks, :-1] = (hidden @ d_output[..., None])[..., 0]
        self.d_heads[networks, -1] = d_output.sum(axis=-1)
        np.multiply(head[:, :-1, None], d_output[:, None], d_hidden)
        self.squares[networks] = (error[:, None] @ error[..., None])[:, 0, 0]


def adam_step(
    values: np.ndarray,
    moments: np.ndarray,
    gradient: np.ndarray,
    step: float,
    rate: float,
) -> None:
    """Update ``values`` and their two ``moments`` in place (Kingma and Ba, 2015), using up ``gradient``."""
    first_decay = 0.9
    second_decay = 0.999
    epsilon = 1e-8
    # The moments are kept as decayed sums; the factors that make them means are folded into the scalars.
    to_mean = (1 - first_decay) / (1 - first_decay**step)
    to_root_mean = math.sqrt((1 - second_decay) / (1 - second_decay**step))
    for start in range(0, len(values), _UPDATE_CHUNK_SIZE):
        chunk = slice(start, start + _UPDATE_CHUNK_SIZE)
        weights = values[chunk]
        first = moments[0, chunk]
        second = moments[1, chunk]
        work = gradient[chunk]
        first *= first_decay
        first += work
        second *= second_decay
        second += np.square(work, work)
        np.sqrt(second, work)
        work += epsilon / to_root_mean
        np.divide(first, work, work)
        work *= rate * to_mean / to_root_mean
        weights -= work


def _apply_output_heads(heads: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    return (heads[:, None, :-1] @ hidden)[:, 0] + heads[:, -1:]


def _tanh_via_exp(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    """tanh(z) = 1 - 2 / (exp(2z) + 1), to within 1e-15. In double precision NumPy's exp is about twice as fast."""
    # From 20 on the result is 1, and the bound keeps exp from overflowing.
    np.minimum(values, 20.0, out=out)
    np.exp(np.add(out, out, out), out)
    out += 1.0
    return np.subtract(1.0, np.divide(2.0, out, out), out)


def _plan_gradient_matmul(
    result: np.ndarray, factors: list[np.ndarray], buffers: list[np.ndarray]
) -> Iterator[tuple]:
    """The copies and arguments of ``matmul`` that make a layer's gradient of two (unit, time, sample) factors."""
    rooms = list(map(_buffer_view_like, buffers, factors))
    d_gates, inputs = (room.reshape(len(room), -1) for room in rooms)
    yield list(zip(rooms, factors)), (d_gates, inputs.T, result)


def _plan_blocked_gradient_matmul(
    result: np.ndarray, factors: list[np.ndarray], buffers: list[np.ndarray]
) -> Iterator[tuple]:
    """Like ``_sum_at_once``, but by small products, a strip of the gradient's columns at a time."""
    (d_gates, inputs), size = factors, len(result) // 4
    gathered = _buffer_view_like(buffers[0], d_gates)
    copies = [(gathered, d_gates)]
    for stop in range(len(inputs), 0, -_STRIP_COLUMNS):
        # The few columns left over are widened to a whole vector, because narrower products round differently.
        strip = slice(
            max(stop - _STRIP_COLUMNS, 0),
            max(stop, _CACHE_LINE_BYTES // result.itemsize),
        )
        # The state is zero at the first step, which therefore adds nothing to the gradient of its weights.
        first = 1 if stop > len(inputs) - size else 0
        left = gathered[:, first:].reshape(len(result), -1)
        right = inputs[strip, first:].transpose(1, 2, 0)
        room = _buffer_view_like(buffers[1], right)
        product = (
            _split_into_panels(left, size),
            room.reshape(-1, room.shape[-1]),
            _split_into_panels(result[:, strip], size),
        )
        yield [*copies, (room, right)], product
        copies = []


def _has_fast_small_matmul() -> bool:
    """With AVX-512, OpenBLAS multiplies small matrices where they lie. Elsewhere it copies the factors of each."""
    extensions = np.show_config(mode="dicts").get("SIMD Extensions", {})
    return not {"AVX512_SKX", "X86_V4"}.isdisjoint(
        [*extensions.get("baseline", ()), *extensions.get("found", ())]
    )


def _split_into_panels(matrix: np.ndarray, hidden_size: int) -> np.ndarray:
    """A view of a product's left factor or result as a stack of a few rows each, the fewer the longer they are."""
    rows = 16 if hidden_size <= 128 else 8
    if hidden_size <= 16 or matrix.shape[-2] % rows or not _has_fast_small_matmul():
        return matrix[..., None, :, :]
    return matrix.reshape(
        *matrix.shape[:-2], matrix.shape[-2] // rows, rows, matrix.shape[-1]
    )


def _tile_size(hidden_size: int) -> int:
    return max(_TILE_CELLS // hidden_size, 32)


def _ensure_3d(matrices: np.ndarray) -> np.ndarray:
    return matrices if matrices.ndim == 3 else matrices[None]


def _buffer_view_like(buffer: np.ndarray, like: np.ndarray) -> np.ndarray:
    """The start of a flat buffer, in the shape of another array."""
    return buffer[: like.size].reshape(like.shape)


def _allocate_columns(dtype: np.dtype, *shape: int) -> np.ndarray:
    columns = _aligned_zeros(dtype, *shape)
    columns[..., :_N_BIASES, :] = 1
    return columns


def _aligned_zeros(dtype: np.dtype, *shape: int) -> np.ndarray:
    """Zeros that start on a cache line, so that vector loads do not straddle two."""
    size = math.prod(shape) * np.dtype(dtype).itemsize
    # NumPy reports a size beyond the address space as a bad value rather than as a lack of memory.
    memory = np.zeros(min(size + _CACHE_LINE_BYTES, sys.maxsize), np.uint8)
    return np.ndarray(shape, dtype, memory, -memory.ctypes.data % _CACHE_LINE_BYTES)


register_pickle_by_value(__name__)

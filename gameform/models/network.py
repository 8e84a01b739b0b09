"""Training and inference for a dense ReLU network on the rows of a single task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise, repeat

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Adam's decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
ADAM_BETAS = (0.9, 0.999)
ADAM_EPSILON = 1e-7

# A dead unit's moments decay into subnormal floats, which CPUs process many times more slowly.
# Moments too small to affect any weight are therefore periodically flushed to zero.
FLUSH_STEPS = 64
NEGLIGIBLE_MOMENT = 1e-28

# Weights per update chunk, sized so that they and their moments fit in the CPU cache.
UPDATE_CHUNK_SIZE = 32_768

# Rows per scoring batch, sized so that their activations fit in the CPU cache.
SCORING_BATCH_SIZE = 256

# Size of the random buffer that dropout masks are sliced from, as a multiple of the largest mask.
MASKS_PER_BUFFER = 32

# In a layer narrower than this, finding inactive units takes longer than multiplying by them.
MIN_UNITS_TO_PRUNE = 150

# Folding linear units only pays off if it removes this fraction of a matrix product's terms.
MIN_FOLDED_SHARE = 0.2

# Vectorized operations are fastest on arrays aligned to this many bytes.
CACHE_LINE = 64


def allocate_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized vector or matrix with each row aligned to a cache line."""
    *leading_dims, length = shape
    items_per_line = CACHE_LINE // dtype.itemsize
    buffer = np.empty(
        (*leading_dims, (length // items_per_line + 2) * items_per_line), dtype
    )
    start = -buffer.ctypes.data % CACHE_LINE // dtype.itemsize
    return buffer[..., start : start + length]


@dataclass(frozen=True)
class Network:
    """A dense network: layer widths (input first) and all kernels and biases in one flat array."""

    widths: tuple[int, ...]
    weights: np.ndarray

    @classmethod
    def fresh(cls, widths: Sequence[int], seed: int) -> "Network":
        """Initialize with Glorot uniform kernels and zero biases (Glorot and Bengio, 2010)."""
        size = sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(widths))
        network = cls(tuple(widths), np.zeros(size, np.float32))
        rng = np.random.default_rng(seed)
        for kernel, _ in network.layers():
            limit = np.sqrt(6 / sum(kernel.shape))
            kernel[:] = rng.uniform(-limit, limit, kernel.shape)
        return network

    def blocks(self) -> list[np.ndarray]:
        """Return each layer as a view of `weights`: one row per input, then a bias row."""
        blocks, start = [], 0
        for fan_in, fan_out in pairwise(self.widths):
            end = start + (fan_in + 1) * fan_out
            blocks.append(self.weights[start:end].reshape(fan_in + 1, fan_out))
            start = end
        return blocks

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's kernel and bias."""
        return [(block[:-1], block[-1]) for block in self.blocks()]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the prediction for each row of `inputs`, without dropout."""
        *hidden_blocks, output_block = self.blocks()
        inputs = np.asarray(inputs)
        dtype = np.result_type(inputs, self.weights)
        outputs = np.empty(len(inputs))
        activations = []
        try_folding = True
        for start in range(0, len(inputs), SCORING_BATCH_SIZE):
            batch = inputs[start : start + SCORING_BATCH_SIZE]
            if not activations or len(batch) < SCORING_BATCH_SIZE:
                # One column per sample, plus a final row of ones for the bias term.
                activations = [
                    np.ones((width + 1, len(batch)), dtype)
                    for width in self.widths[:-1]
                ]
                zeros = np.zeros((max(self.widths), len(batch)), dtype)
            activations[0][:-1] = batch.T
            for block, (layer_input, layer_output) in zip(
                hidden_blocks, pairwise(activations)
            ):
                if layer_input is not activations[0]:
                    active_units = ActiveUnits(layer_input)
                    folded = None
                    if (
                        try_folding
                        and layer_input is activations[1]
                        and len(batch) == SCORING_BATCH_SIZE
                    ):
                        folded = active_units.folded(
                            block, hidden_blocks[0], activations[0]
                        )
                        # Checking has a cost, and if it fails here, later batches likely will too.
                        try_folding = folded is not None
                    block, layer_input = folded or map(
                        active_units.rows_of, (block, layer_input)
                    )
                sums = np.matmul(block.T, layer_input, out=layer_output[:-1])
                np.maximum(sums, zeros[: len(sums)], out=sums)
            row_major = np.ascontiguousarray(activations[-1][:-1].T)
            outputs[start : start + SCORING_BATCH_SIZE] = (
                row_major @ output_block[:-1, 0] + output_block[-1, 0]
            )
        return outputs


class ActiveUnits:
    """The hidden units with any nonzero value in `activations`, which has one row per unit.

    Inactive units contribute nothing to matrix products, so pruning them does not change results.
    """

    def __init__(self, activations: np.ndarray) -> None:
        self._signal, self._units = activations, None
        if len(activations) >= MIN_UNITS_TO_PRUNE:
            # Activations are non-negative, so summing them is equivalent to `any`, and faster.
            (self._units,) = (
                activations @ np.ones(activations.shape[1], activations.dtype)
            ).nonzero()

    def rows_of(self, matrix: np.ndarray) -> np.ndarray:
        """Select the active units' rows, or all rows if the layer is too narrow to prune."""
        return matrix if self._units is None else matrix.take(self._units, axis=0)

    def folded(
        self, weights_out: np.ndarray, weights_in: np.ndarray, inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return smaller weights and activations with the same product, or `None` if not worthwhile.

        Units that are active for the whole batch are linear in `inputs`, so they are replaced by
        `inputs` weighted by the product of their `weights_in` and `weights_out`. This affects only
        rounding. The next layer's bias is folded into the weights for the inputs' row of ones.
        """
        if self._units is None:
            return None
        units, num_inputs = self._units[:-1], len(inputs)
        always_active = (self._signal > 0).all(axis=1)[units]
        linear = units[always_active]
        nonlinear = units[~always_active]
        if (
            len(linear) - num_inputs <= MIN_FOLDED_SHARE * len(units)
            or not np.isfinite(inputs).all()
        ):
            return None
        indices = np.append(linear[:num_inputs], nonlinear)
        weights = weights_out.take(indices, axis=0)
        activations = self._signal.take(indices, axis=0)
        activations[:num_inputs] = inputs
        weights_in.take(linear, axis=1).dot(
            weights_out.take(linear, axis=0), weights[:num_inputs]
        )
        weights[num_inputs - 1] += weights_out[-1]
        return weights, activations


class Dropout:
    """Inverted dropout masks, which zero a fraction of the units and rescale the rest.

    Each mask is a slice at a random offset in a pregenerated buffer, which is several times faster
    than sampling for every unit and step.
    """

    def __init__(
        self, rate: float, max_mask_size: int, rng: np.random.Generator
    ) -> None:
        self._random = rng
        keep_mask = rng.random(MASKS_PER_BUFFER * max_mask_size) >= rate
        self._draws = (keep_mask / (1 - rate)).astype(np.float32)

    def mask(self, shape: tuple[int, int]) -> np.ndarray:
        """Sample a mask for one layer's activations."""
        size = shape[0] * shape[1]
        start = int(self._random.random() * (len(self._draws) - size))
        return self._draws[start : start + size].reshape(shape)

    def masks(self, widths: Sequence[int], batch_size: int) -> list[np.ndarray]:
        """Sample one mask per layer for a single batch."""
        return [self.mask((width, batch_size)) for width in widths]

    def series(
        self, widths: Sequence[int], batch_size: int, num_batches: int
    ) -> Iterator[Sequence[np.ndarray]]:
        """Return the same masks as `num_batches` calls to `masks`, using a single RNG call."""
        layer_masks = []
        for width, fractions in zip(
            widths, self._random.random((num_batches, len(widths))).T
        ):
            windows = sliding_window_view(self._draws, width * batch_size)
            masks = windows.reshape(len(windows), width, batch_size)
            layer_masks.append(
                [masks[start] for start in (fractions * (len(masks) - 1)).astype(int)]
            )
        return zip(*layer_masks) if layer_masks else repeat((), num_batches)


class Gradient:
    """The weight gradient, computed lazily in chunks from each layer's activations and deltas.

    All chunks reuse one buffer that stays in the CPU cache, whereas a full gradient would be
    evicted before it was used.
    """

    def __init__(
        self, activations: Sequence[np.ndarray], deltas: Sequence[np.ndarray]
    ) -> None:
        sizes = (
            len(activation) * len(delta)
            for activation, delta in zip(activations, deltas)
        )
        offsets = list(accumulate(sizes, initial=0))
        padding = CACHE_LINE * -(-2 * max(map(len, deltas)) // CACHE_LINE)
        buffer = allocate_aligned(
            (UPDATE_CHUNK_SIZE + 2 * padding,), activations[0].dtype
        )
        self._pieces = []
        for start in range(0, offsets[-1], UPDATE_CHUNK_SIZE):
            end = min(start + UPDATE_CHUNK_SIZE, offsets[-1])
            products = []
            for activation, delta, (layer_start, layer_end) in zip(
                activations, deltas, pairwise(offsets)
            ):
                if max(start, layer_start) < min(end, layer_end):
                    # Add a row at each end, as a single row would be summed in a different order.
                    first_row = max((start - layer_start) // len(delta) - 1, 0)
                    rows = activation[first_row : (end - layer_start) // len(delta) + 2]
                    grads = buffer[
                        padding + layer_start + first_row * len(delta) - start :
                    ]
                    grads = grads[: len(rows) * len(delta)].reshape(
                        len(rows), len(delta)
                    )
                    products.append((rows, delta.T, grads))
            self._pieces.append((products, buffer[padding : padding + end - start]))

    def __iter__(self) -> Iterator[np.ndarray]:
        """Yield chunks of up to `UPDATE_CHUNK_SIZE` gradients. Each is overwritten by the next."""
        for products, chunk in self._pieces:
            for rows, delta, grads in products:
                rows.dot(delta, grads)
            yield chunk


class Backpropagation:
    """Computes the gradient of a network's mean squared error on fixed-size batches with dropout.

    Activations have one column per sample and a final row of ones, so each layer needs one matrix
    product in the forward pass and two in the backward pass, including its bias. Weights are read
    in place: copying out those of the `ActiveUnits` costs more than it saves on small batches.
    """

    def __init__(self, network: Network, batch_size: int, dropout: Dropout) -> None:
        blocks = network.blocks()
        dtype = network.weights.dtype
        self.signals = [np.ones((len(block), batch_size), dtype) for block in blocks]
        *deltas, self._errors = [
            np.zeros((len(block.T), batch_size), dtype) for block in blocks
        ]
        gates = list(map(np.empty_like, deltas))
        sums = [activation[:-1] for activation in self.signals[1:]]
        self._forwards = list(
            zip((block.T for block in blocks), self.signals, sums, gates)
        )
        self._backwards = list(
            zip((block[:-1] for block in blocks[1:]), deltas, gates)
        )[::-1]
        self._last = blocks[-1].T
        self._zero = np.zeros((), dtype)
        self.pieces = Gradient(self.signals, [*deltas, self._errors])
        self._draw_masks = partial(dropout.masks, network.widths[1:-1], batch_size)

    @property
    def gradient(self) -> np.ndarray:
        """The last batch's full gradient as a single array."""
        return np.concatenate([chunk.copy() for chunk in self.pieces])

    def run(
        self, inputs: np.ndarray, labels: np.ndarray, masks: Sequence[np.ndarray] = ()
    ) -> float:
        """Run the forward and backward passes with the current weights and return the batch MSE.

        Dropout `masks` are sampled if not provided.
        """
        self.signals[0][:-1] = inputs.T
        for (kernel, activation, sums, gate), mask in zip(
            self._forwards, masks or self._draw_masks()
        ):
            kernel.dot(activation, sums)
            gate[:] = sums > self._zero
            gate *= mask
            sums *= gate
        errors = self._last.dot(self.signals[-1])[0] - labels

        upstream_grad = np.multiply(errors, 2 / len(labels), out=self._errors)
        for kernel, delta, gate in self._backwards:
            upstream_grad = kernel.dot(upstream_grad, delta)
            upstream_grad *= gate
        return float(errors.dot(errors)) / len(labels)


class Adam:
    """The Adam optimizer. `moments` holds the decayed sums of gradients and squared gradients."""

    def __init__(self, learning_rate: float, moments: np.ndarray, steps: float) -> None:
        self.rate = learning_rate
        self.moments = moments
        self.steps = steps

    def step(self, weights: np.ndarray, gradient: np.ndarray | Gradient) -> None:
        """Update `weights` in place, overwriting `gradient` as scratch space."""
        self.steps += 1
        if int(self.steps) % FLUSH_STEPS == 0:
            self.moments *= np.abs(self.moments) >= NEGLIGIBLE_MOMENT
        # These scalars convert the sums to bias-corrected means without a pass over the arrays.
        m_scale, v_scale = ((1 - beta) / (1 - beta**self.steps) for beta in ADAM_BETAS)
        factors = (
            *ADAM_BETAS,
            ADAM_EPSILON / v_scale**0.5,
            self.rate * m_scale / v_scale**0.5,
        )
        beta1, beta2, epsilon, step_size = [
            np.array(factor, weights.dtype) for factor in factors
        ]
        starts = range(0, len(weights), UPDATE_CHUNK_SIZE)
        grad_chunks = (
            np.split(gradient, starts[1:])
            if isinstance(gradient, np.ndarray)
            else gradient
        )
        for start, grads in zip(starts, grad_chunks):
            chunk = slice(start, start + UPDATE_CHUNK_SIZE)
            m = self.moments[0, chunk]
            v = self.moments[1, chunk]
            chunk_weights = weights[chunk]
            m *= beta1
            m += grads
            v *= beta2
            v += np.square(grads, out=grads)
            update = np.sqrt(v, out=grads)
            update += epsilon
            np.divide(m, update, out=update)
            update *= step_size
            chunk_weights -= update

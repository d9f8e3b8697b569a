"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax, for one task's rows.

It predicts a unit's class and then the unit within it (Mikolov et al., 2011), so a step costs about
the square root of a full softmax. Arrays are laid out as step, feature, lane: each lane reads its
own text, and numpy's inner loops run along the lanes.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from cartstrata.llm.arrays import sizes_to_offsets, is_run_start

NUM_CLASSES = 32
WINDOW_STEPS = 32
LANES = 256

# Fewer lanes are used on little text, so that it still gives this many updates.
_MIN_UPDATES = 64


class RecurrentNetwork:
    """The shape of a network over units that are numbered by falling ``masses``.

    The unit ``end`` closes a text and clears the state. Weights are one flat array, passed in.
    """

    def __init__(self, masses: np.ndarray, end: int, width: int):
        roots = np.sqrt(masses)
        bins = (NUM_CLASSES * (np.cumsum(roots) - roots) / roots.sum()).astype(int)
        self.masses = masses
        self.end = end
        self.width = width
        self.class_of = (np.cumsum(is_run_start(bins)) - 1).astype(np.uint8)
        self.class_bounds = sizes_to_offsets(np.bincount(self.class_of)).tolist()
        # Where there is one column more than the width, it holds the bias.
        self.shapes = {
            "embedding": (len(masses), width),
            "entry": (3 * width, width + 1),
            "recurrent": (3 * width, width),
            "classes": (len(self.class_bounds) - 1, width + 1),
            "units": (len(masses), width + 1),
        }
        self.limits = sizes_to_offsets(
            [rows * columns for rows, columns in self.shapes.values()]
        )

    def initial_weights(self) -> np.ndarray:
        """Small random weights, with biases that predict each unit by its mass."""
        weights = (
            np.random.default_rng(0).normal(0, 0.02, self.limits[-1]).astype(np.float32)
        )
        layers = self._layers(weights)
        layers.entry *= 8
        layers.entry[self.width : 2 * self.width, -1] = np.linspace(-1, 1.5, self.width)
        layers.classes[:, -1] = np.log(np.bincount(self.class_of, self.masses))
        layers.units[:, -1] = np.log(self.masses)
        return weights

    def train(
        self, weights: np.ndarray, streams: Iterable[np.ndarray], rate: float
    ) -> tuple[np.ndarray, int]:
        """New weights after one pass of Adam over streams of whole texts, and their length."""
        weights, mean, spread = (
            weights.copy(),
            np.zeros_like(weights),
            np.zeros_like(weights),
        )
        seen = updates = 0
        for stream in streams:
            seen += len(stream)
            lanes = min(LANES, 1 + len(stream) // (WINDOW_STEPS * _MIN_UPDATES))
            shape = lanes, -(-len(stream) // lanes)
            inputs = np.resize(np.roll(stream, 1), shape).T
            targets = np.resize(stream, shape).T
            state = np.zeros((self.width, lanes), np.float32)
            for start in range(0, len(inputs), WINDOW_STEPS):
                window = slice(start, start + WINDOW_STEPS)
                slope, state = self.gradient(
                    weights, inputs[window], targets[window], state
                )
                updates += 1
                mean += 0.2 * (slope - mean)
                spread += max(0.02, 1 / updates) * (slope * slope + 1e-4 - spread)
                weights -= rate * mean / np.sqrt(spread)
        return weights, seen

    def log_likelihoods(
        self, weights: np.ndarray, units: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """The natural log of each whole text's probability. State carries across its windows."""
        layers = self._layers(weights)
        sizes = np.diff(bounds)
        previous = np.roll(units, 1)
        totals = np.zeros(len(sizes))
        longest_first = np.argsort(-sizes, kind="stable")
        for first in range(0, len(sizes), LANES):
            texts = longest_first[first : first + LANES]
            done = 0
            state = np.zeros((self.width, len(texts)), weights.dtype)
            while len(texts := texts[sizes[texts] > done]):
                until = min(done + WINDOW_STEPS * LANES // len(texts), sizes[texts[0]])
                steps = np.arange(done, until)[:, None]
                places = bounds[texts] + np.minimum(steps, sizes[texts] - 1)
                states = self._unroll(
                    layers, previous[places], state[:, : len(texts)]
                ).after
                logs, _ = self._predict(layers, states, units[places])
                totals[texts] += (logs * (steps < sizes[texts])).sum(
                    axis=0, dtype=np.float64
                )
                state, done = states[-1], until
        return totals

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The slope of a window's loss, propagated back to its start only, and its last state."""
        flat, width = np.zeros_like(weights), self.width
        layers = self._layers(weights)
        slopes = self._layers(flat)
        run = self._unroll(layers, inputs, state)
        _, by_state = self._predict(layers, run.after, targets, slopes)

        reset, update, fresh = np.split(run.gates, 3, axis=1)
        by_fresh = (1 - update) * (1 - fresh * fresh)
        by_memory = by_fresh * reset
        by_reset = by_memory * run.echoes[:, 2 * width :] * (2 - 2 * reset)
        by_update = (run.after - fresh) * (2 - 2 * update)
        by_gate = np.stack([by_reset, by_update, by_memory], axis=1)
        by_echo = by_gate.reshape(run.echoes.shape)
        later = 0
        for step in reversed(range(len(inputs))):
            total = np.add(by_state[step], later, out=by_state[step])
            by_gate[step] *= total
            later = (
                layers.recurrent.T @ by_echo[step] + update[step] * total
            ) * run.goes_on[step]
        slopes.recurrent[:] = (by_echo @ run.before.swapaxes(1, 2)).sum(axis=0)

        by_entry = by_echo
        by_entry[:, 2 * width :] = by_fresh * by_state
        slopes.entry[:] = (by_entry @ run.entries).sum(axis=0)
        by_embedding = layers.entry[:, :-1].T @ by_entry
        read = inputs.astype(np.intp).ravel()
        for column, own in zip(slopes.embedding.T, by_embedding.swapaxes(0, 1)):
            column[:] = np.bincount(read, own.ravel(), len(column))
        return flat, run.after[-1]

    def _layers(self, weights: np.ndarray) -> SimpleNamespace:
        parts = zip(self.shapes.items(), np.split(weights, self.limits[1:-1]))
        return SimpleNamespace(
            **{name: part.reshape(shape) for (name, shape), part in parts}
        )

    def _unroll(
        self, layers: SimpleNamespace, inputs: np.ndarray, state: np.ndarray
    ) -> SimpleNamespace:
        width = self.width
        entries = np.insert(layers.embedding, width, 1, axis=1).take(inputs, axis=0)
        gates = layers.entry @ entries.swapaxes(1, 2)
        goes_on = (inputs != self.end).astype(state.dtype, order="C")
        echoes = np.empty_like(gates)
        before, after = np.empty((2, len(inputs), *state.shape), state.dtype)
        for step, gate in enumerate(gates):
            state = np.multiply(state, goes_on[step], out=before[step])
            echo = np.matmul(layers.recurrent, state, out=echoes[step])
            both, fresh = gate[: 2 * width], gate[2 * width :]
            both += echo[: 2 * width]
            np.tanh(both, out=both)
            both += 1
            both *= 0.5
            fresh += both[:width] * echo[2 * width :]
            np.tanh(fresh, out=fresh)
            state = np.add(fresh, both[width:] * (state - fresh), out=after[step])
        return SimpleNamespace(
            entries=entries,
            gates=gates,
            echoes=echoes,
            goes_on=goes_on,
            before=before,
            after=after,
        )

    def _predict(
        self,
        layers: SimpleNamespace,
        states: np.ndarray,
        targets: np.ndarray,
        slopes: SimpleNamespace | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """The targets' log probabilities. Given ``slopes`` to fill, also the states' slope."""
        order = np.argsort(self.class_of.take(targets.ravel()), kind="stable")
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        units = targets.ravel().take(order).astype(np.intp)
        features = np.ones((*targets.shape, self.width + 1), states.dtype)
        features[..., :-1] = states.swapaxes(1, 2)
        features = features.reshape(len(order), -1).take(order, axis=0)

        classes = self.class_of.take(units).astype(np.intp)
        logs, by_feature = _softmax(
            layers.classes, features, classes, slopes and slopes.classes
        )
        limits = np.searchsorted(classes, np.arange(len(self.class_bounds))).tolist()
        for (low, high), (start, end) in zip(
            pairwise(self.class_bounds), pairwise(limits)
        ):
            if high - low > 1 and end > start:
                own, by_own = _softmax(
                    layers.units[low:high],
                    features[start:end],
                    units[start:end] - low,
                    slopes and slopes.units[low:high],
                )
                logs[start:end] += own
                if slopes:
                    by_feature[start:end] += by_own
        logs = logs.take(back).reshape(targets.shape)
        if not slopes:
            return logs, None
        return (
            logs,
            by_feature.take(back, axis=0)
            .reshape(*logs.shape, -1)
            .swapaxes(1, 2)
            .copy(),
        )


def _softmax(
    weights: np.ndarray,
    features: np.ndarray,
    chosen: np.ndarray,
    slope: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    odds = weights @ features.T
    odds -= odds.max(axis=0)
    cells = chosen * len(chosen) + np.arange(len(chosen))
    logits = odds.take(cells)
    totals = np.exp(odds, out=odds).sum(axis=0)
    if slope is None:
        return logits - np.log(totals), None
    odds *= 1 / totals
    odds.ravel()[cells] -= 1
    slope[:] = odds @ features
    return logits - np.log(totals), odds.T @ weights[:, :-1]

"""A bidirectional LSTM with a linear-chain CRF layer (Huang, Xu and Yu, 2015), in NumPy.

Tags use the BIO scheme: 0 is outside, and entity type ``k`` has begin tag ``2k + 1`` and inside tag
``2k + 2``. Arrays are time-major, (time, ..., sequence), so one step advances a whole batch in both
directions. Gates use softsign, x / (1 + |x|), which is several times cheaper here than tanh.
"""

from dataclasses import dataclass

import numpy as np

from cellmood.llm.optimizer import Adam

OUTSIDE_TAG = 0

_FLOAT_DTYPE = np.float32
_INVALID_TRANSITION_SCORE = -1e4
_MIN_LOG_ODDS = -25.0
_MAX_GRADIENT_NORM = 5.0


@dataclass(frozen=True)
class BiLstmCrf:
    """Model weights: ``embedding``, ``transition``, and per-direction ``gates``, ``emission``."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls,
        vocab_size: int,
        n_types: int,
        n_inputs: int,
        n_hidden: int,
        rng: np.random.Generator,
    ) -> "BiLstmCrf":
        """Initialize a model with small random weights."""
        n_tags = 2 * n_types + 1
        weights = {
            "embedding": rng.normal(0, 1, (n_inputs, vocab_size)),
            "gates": rng.normal(0, 0.25, (2, 4 * n_hidden, n_inputs + n_hidden + 1)),
            "emission": rng.normal(0, 0.25, (2, n_tags, n_hidden + 1)),
            "transition": np.zeros((n_tags, n_tags)),
        }
        weights["gates"][:, :n_hidden, -1] = np.linspace(0, 6, n_hidden)
        return cls(
            {name: values.astype(_FLOAT_DTYPE) for name, values in weights.items()}
        )

    def train(
        self,
        symbols: np.ndarray,
        tags: np.ndarray,
        n_steps: int,
        batch_size: int,
        rng: np.random.Generator,
    ) -> None:
        """Fit the weights in place by maximum likelihood on (time, sequence) symbols and tags."""
        optimizer = Adam(self.weights, rate=0.05, n_steps=n_steps)
        for _ in range(n_steps):
            batch = rng.integers(symbols.shape[1], size=batch_size)
            _, gradients = self.loss_and_gradients(symbols[:, batch], tags[:, batch])
            norm = np.sqrt(sum(np.square(grad).sum() for grad in gradients.values()))
            scale = _MAX_GRADIENT_NORM / max(norm, _MAX_GRADIENT_NORM)
            optimizer.step({name: scale * grad for name, grad in gradients.items()})

    def decode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the Viterbi-decoded tags and the (time, tag, sequence) emission scores."""
        emissions = self._emissions(symbols)
        transitions = self._transitions()
        tags = np.full(symbols.shape, OUTSIDE_TAG, np.uint8)
        decode_indices = np.flatnonzero(
            ~_is_provably_all_outside(emissions, transitions)
        )
        tags[:, decode_indices] = _viterbi(
            emissions.take(decode_indices, axis=2), transitions
        )
        return tags, emissions

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the mean negative log-likelihood per sequence and its gradient for each weight."""
        cache = []
        loss, d_emissions, d_transitions = self._crf_loss(
            self._emissions(symbols, cache), tags
        )
        gradients = self._backpropagate(symbols, cache, d_emissions)
        return loss, gradients | {"transition": d_transitions}

    def _transitions(self) -> np.ndarray:
        """Return transition scores, masked so an inside tag only follows a tag of the same type."""
        source, target = np.indices(self.weights["transition"].shape)
        is_inside = (target > 0) & (target % 2 == 0)
        is_invalid = is_inside & (source != target) & (source != target - 1)
        return np.where(
            is_invalid, _INVALID_TRANSITION_SCORE, self.weights["transition"]
        )

    def _emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run both LSTMs to get emission scores, saving activations in ``cache`` for backprop."""
        embedding, gates, emission = (
            self.weights[n] for n in ("embedding", "gates", "emission")
        )
        (n_steps, n_seqs), n_inputs, n_hidden = (
            symbols.shape,
            len(embedding),
            gates.shape[1] // 4,
        )
        inputs = np.zeros((2, n_inputs + n_hidden + 1, n_seqs), embedding.dtype)
        inputs[:, -1] = 1
        cell = np.zeros((2, n_hidden, n_seqs), embedding.dtype)
        preactivations, activations = np.empty(
            (2, 2, 4 * n_hidden, n_seqs), embedding.dtype
        )
        forget_gate, input_gate, output_gate, candidate = np.split(
            activations, 4, axis=1
        )
        gate_values = activations[:, : 3 * n_hidden]
        scores = np.zeros((n_steps, emission.shape[1], n_seqs), embedding.dtype)
        for timesteps in zip(range(n_steps), reversed(range(n_steps))):
            for direction_inputs, t in zip(inputs, timesteps):
                embedding.take(
                    symbols[t], axis=1, out=direction_inputs[:n_inputs], mode="clip"
                )
            _softsign(np.matmul(gates, inputs, out=preactivations), out=activations)
            gate_values += 1
            gate_values *= 0.5
            prev_cell, cell = cell, forget_gate * cell
            cell += input_gate * candidate
            cell_act = _softsign(cell)
            if cache is not None:
                cache.append((inputs.copy(), activations.copy(), prev_cell, cell_act))
            np.multiply(output_gate, cell_act, out=inputs[:, n_inputs:-1])
            for direction_scores, t in zip(emission @ inputs[:, n_inputs:], timesteps):
                scores[t] += direction_scores
        return scores

    def _crf_loss(
        self, emissions: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the CRF loss and its emission and transition gradients by forward-backward."""
        transitions = self._transitions().astype(float)
        n_steps, n_tags, n_seqs = emissions.shape
        scores = (emissions - emissions.max(axis=1, keepdims=True)).astype(float)
        exp_scores = np.exp(scores)
        exp_trans = np.exp(transitions)
        alpha = np.zeros((n_steps + 1, n_tags, n_seqs))
        alpha[0, OUTSIDE_TAG] = 1
        scales = np.empty((n_steps, 1, n_seqs))
        for t in range(n_steps):
            unscaled_alpha = (exp_trans.T @ alpha[t]) * exp_scores[t]
            scales[t] = unscaled_alpha.sum(axis=0)
            alpha[t + 1] = unscaled_alpha / scales[t]
        exp_scores /= scales
        beta = np.ones_like(exp_scores)
        for t in range(n_steps - 1, 0, -1):
            beta[t - 1] = exp_trans @ (beta[t] * exp_scores[t])

        is_gold = tags[:, None] == np.arange(n_tags)[:, None]
        prev_tags = np.vstack([np.full((1, n_seqs), OUTSIDE_TAG), tags[:-1]])
        gold_counts = np.bincount(
            (prev_tags * n_tags + tags).ravel(), minlength=n_tags**2
        )
        gold_counts = gold_counts.reshape(n_tags, n_tags)
        expected_counts = exp_trans * np.tensordot(
            alpha[:-1], beta * exp_scores, ([0, 2], [0, 2])
        )
        loss = (
            np.log(scales).sum()
            - scores[is_gold].sum()
            - (gold_counts * transitions).sum()
        )
        d_emissions = ((alpha[1:] * beta - is_gold) / n_seqs).astype(emissions.dtype)
        return loss / n_seqs, d_emissions, (expected_counts - gold_counts) / n_seqs

    def _backpropagate(
        self, symbols: np.ndarray, cache: list, d_emissions: np.ndarray
    ) -> dict[str, np.ndarray]:
        embedding, gates, emission = (
            self.weights[n] for n in ("embedding", "gates", "emission")
        )
        n_inputs = len(embedding)
        n_hidden = gates.shape[1] // 4
        inputs, activations, prev_cell, cell_act = map(np.stack, zip(*cache))
        forget_gate, input_gate, output_gate, candidate = np.split(
            activations, 4, axis=2
        )
        d_scores = np.stack([d_emissions, d_emissions[::-1]], axis=1)
        d_outputs = emission[:, :, :-1].mT @ d_scores

        # Derivatives of the cell state (hidden state for the output gate) w.r.t. preactivations.
        d_gates = np.concatenate([prev_cell, candidate, cell_act, input_gate], axis=2)
        d_gates[:, :, : 3 * n_hidden] *= 0.5 * _softsign_derivative(
            2 * activations[:, :, : 3 * n_hidden] - 1
        )
        d_gates[:, :, 3 * n_hidden :] *= _softsign_derivative(candidate)
        dh_dc = output_gate * _softsign_derivative(cell_act)
        recurrent = gates[:, :, n_inputs:-1].mT.copy()
        d_hidden = d_cell = 0
        for step in reversed(range(len(cache))):
            d_hidden = d_hidden + d_outputs[step]
            d_cell = d_cell + d_hidden * dh_dc[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
            d_hidden = recurrent @ d_gates[step]
            d_cell = d_cell * forget_gate[step]

        d_inputs = gates[:, :, :n_inputs].mT @ d_gates
        d_embeds = (
            (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1).reshape(n_inputs, -1)
        )
        hidden = np.concatenate([output_gate * cell_act, inputs[:, :, -1:]], axis=2)
        vocab_size = embedding.shape[1]
        return {
            "embedding": np.stack(
                [np.bincount(symbols.ravel(), w, vocab_size) for w in d_embeds]
            ),
            "gates": (d_gates @ inputs.mT).sum(axis=0),
            "emission": (d_scores @ hidden.mT).sum(axis=0),
        }


def _is_provably_all_outside(
    emissions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Check, per sequence, whether the all-outside path is more likely than all others combined.

    If so, it must be the Viterbi path. The check costs one small matrix product per step. Clamping
    tiny odds and overflow can only cause false negatives.
    """
    exp_trans = np.exp(transitions - transitions[OUTSIDE_TAG, OUTSIDE_TAG]).T
    odds = np.zeros_like(emissions[0])
    odds[OUTSIDE_TAG] = 1
    with np.errstate(over="ignore", invalid="ignore"):
        for scores in emissions:
            odds = exp_trans @ odds
            odds *= np.exp(np.maximum(scores - scores[OUTSIDE_TAG], _MIN_LOG_ODDS))
        return odds.sum(axis=0) < 2


def _viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    path_scores = emissions.copy()
    path_scores[0] += transitions[OUTSIDE_TAG, :, None]
    for t in range(1, len(path_scores)):
        path_scores[t] += (path_scores[t - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.empty(path_scores[:, OUTSIDE_TAG].shape, np.intp)
    tags[-1] = path_scores[-1].argmax(axis=0)
    for t in range(len(path_scores) - 2, -1, -1):
        tags[t] = (path_scores[t] + transitions.take(tags[t + 1], axis=1)).argmax(
            axis=0
        )
    return tags


def _softsign(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    denominator = np.abs(values, out=out)
    denominator += 1
    return np.divide(values, denominator, out=denominator)


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of :func:`_softsign` from its output."""
    return np.square(1 - np.abs(activations))

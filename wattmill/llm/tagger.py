"""A character-level BiLSTM-CRF sequence tagger (Lample et al., 2016), implemented in NumPy.

Texts are split into overlapping windows, so about a thousand can be batched into one matrix
multiplication. Each window scores its core characters, using its margins as context. It is then
decoded for every pair of entry and exit tags, and one pass over the text selects the best sequence
of pairs. This gives the exact Viterbi path for the whole text.

Tag 0 means outside any span. Arrays have shape (position, feature, window).
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np

from wattmill.llm.frames import lengths_to_offsets, concat_ranges, iter_runs

CORE, MARGIN = 384, 32

_HIDDEN, _EMBEDDING = 12, 8
_WINDOW_BATCH_SIZE = 1024

# ASCII characters map to themselves, except digits, which map to "0". Non-ASCII maps to 128.
_SYMBOL_LOOKUP = np.array(
    [ord("0") if chr(code).isdigit() else code for code in range(129)], np.uint8
)


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF weights. ``gates`` and ``outputs`` stack both directions, forward first."""

    embeddings: np.ndarray
    gates: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, num_tags: int, seed: int = 0) -> "Tagger":
        """Initialise random weights, with similar letter embeddings and a positive forget bias."""
        rng = np.random.default_rng(seed)
        embeddings = rng.normal(0, 1, (len(_SYMBOL_LOOKUP), _EMBEDDING))
        embeddings[
            [chr(code).isalpha() or code == 128 for code in range(len(_SYMBOL_LOOKUP))]
        ] *= 0.2
        gates = rng.normal(0, 0.2, (2, 4 * _HIDDEN, _HIDDEN + _EMBEDDING + 1))
        gates[:, _HIDDEN : 2 * _HIDDEN, -1] += 1
        outputs = rng.normal(0, 0.2, (2, num_tags, _HIDDEN))
        weights = (
            embeddings,
            gates,
            outputs,
            np.zeros((num_tags, 1)),
            2 * np.eye(num_tags),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def trained(
        self,
        texts: Sequence[str],
        tags: np.ndarray,
        steps: int,
        batch_size: int = 48,
        seed: int = 0,
    ) -> "Tagger":
        """Return a copy trained with Adam to maximise the tag likelihood on equal-length texts."""
        rng = np.random.default_rng(seed)
        symbols = _encode_chars("".join(texts)).reshape(tags.shape)
        weights = astuple(self)
        model = Tagger(*weights)
        exp_avgs, exp_avg_sqs = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(tags), size=batch_size)
            _, gradients = model.loss_and_gradients(
                symbols[batch_indices].T, tags[batch_indices].T
            )
            grad_norm = np.sqrt(sum((grad**2).sum() for grad in gradients))
            learning_rate = 0.04 * min(1, step / 20, 2 * (1 - step / steps) + 0.02)
            for param, exp_avg, exp_avg_sq, gradient in zip(
                weights, exp_avgs, exp_avg_sqs, gradients
            ):
                gradient = gradient / max(1, grad_norm / 5)
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
                param -= (
                    learning_rate
                    * exp_avg
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
                )
        return model

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean negative log likelihood of a batch and each weight's gradient."""
        seq_len, num_windows = symbols.shape
        bi_symbols = np.stack([symbols, symbols[::-1]], axis=1)
        steps = [
            [array.copy() for array in step]
            for step in self._steps(self.gates, bi_symbols)
        ]
        inputs, gates, cells, hidden = map(np.array, zip(*steps))
        scores = self.outputs @ hidden
        loss, d_scores, d_transitions = _crf_loss(
            scores[:, 0] + scores[::-1, 1] + self.biases, self.transitions, tags
        )
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(hidden.dtype)
        d_lstm_out = self.outputs.transpose(0, 2, 1) @ d_scores

        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        tanh_cells = np.tanh(cells)
        prev_cells = np.concatenate([0 * cells[:1], cells[:-1]])
        dh_dc = output_gate * (1 - tanh_cells**2)
        d_gates = np.concatenate(
            [candidate, prev_cells, tanh_cells, input_gate * (1 - candidate**2)], axis=2
        )
        d_gates[:, :, : 3 * _HIDDEN] *= (2 * gates * (1 - gates))[:, :, : 3 * _HIDDEN]
        d_inputs = np.zeros((seq_len + 1, *inputs.shape[1:]), inputs.dtype)
        transposed_weights = self.gates.transpose(0, 2, 1)
        d_cell = 0
        for t in reversed(range(seq_len)):
            d_hidden = d_lstm_out[t] + d_inputs[t + 1, :, :_HIDDEN]
            d_cell = d_cell + d_hidden * dh_dc[t]
            d_gates[t] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
            d_inputs[t] = transposed_weights @ d_gates[t]
            d_cell = d_cell * forget_gate[t]

        d_embedded = np.moveaxis(d_inputs[:-1, :, _HIDDEN:-1], 2, 0).reshape(
            _EMBEDDING, -1
        )
        gradients = [
            np.column_stack(
                [
                    np.bincount(bi_symbols.ravel(), row, len(_SYMBOL_LOOKUP))
                    for row in d_embedded
                ]
            ),
            (d_gates @ inputs.swapaxes(2, 3)).sum(axis=0),
            (d_scores @ hidden.swapaxes(2, 3)).sum(axis=0),
            d_scores[:, 0].sum(axis=(0, 2))[:, None],
            d_transitions,
        ]
        return loss / num_windows, [grad / num_windows for grad in gradients]

    def spans(self, texts: Sequence[str]) -> list[list[tuple[int, int, int]]]:
        """Predict each text's spans as (tag, start, end), in code points with end exclusive."""
        scores, offsets = self.scores(texts)
        candidate_cumsum = lengths_to_offsets(may_end_span(scores, self.transitions))
        candidate_indices = np.flatnonzero(np.diff(candidate_cumsum[offsets]))
        window_counts = np.diff(offsets)[candidate_indices]
        candidate_scores = scores[
            :, :, concat_ranges(offsets[candidate_indices], window_counts)
        ]
        predictions: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for i, tags in zip(
            candidate_indices, decode(candidate_scores, window_counts, self.transitions)
        ):
            runs = (run for run in iter_runs(tags[: len(texts[i])]) if tags[run.start])
            predictions[i] = [
                (int(tags[run.start]), run.start, run.stop) for run in runs
            ]
        return predictions

    def scores(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the emission scores for the window cores and each text's window offsets."""
        window_counts = np.array([-(-len(text) // CORE) for text in texts], np.int64)
        padded = (
            text.ljust(count * CORE + MARGIN)
            for text, count in zip(texts, window_counts)
        )
        symbols = _encode_chars(" " * MARGIN + "".join(padded))
        starts = (
            np.arange(window_counts.sum()) * CORE
            + np.repeat(np.arange(len(texts)), window_counts) * MARGIN
        )
        batches = np.array_split(starts, len(starts) // _WINDOW_BATCH_SIZE + 1)
        positions = np.arange(CORE + 2 * MARGIN)[:, None]
        scores = [self._core_scores(symbols[positions + batch]) for batch in batches]
        return np.concatenate(scores, axis=2), lengths_to_offsets(window_counts)

    def _core_scores(self, symbols: np.ndarray) -> np.ndarray:
        scores = np.tile(self.biases, (CORE, 1, symbols.shape[1]))
        for gates, outputs, direction in zip(self.gates, self.outputs, (1, -1)):
            steps = self._steps(gates, symbols[::direction][: MARGIN + CORE])
            for t, (*_, hidden) in enumerate(steps, -MARGIN):
                if t >= 0:
                    scores[::direction][t] += outputs @ hidden
        return scores

    def _steps(
        self, weights: np.ndarray, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the LSTM inputs, gates, cell state and hidden state per step. Buffers are reused."""
        *directions, num_windows = symbols.shape[1:]
        inputs = np.ones((*directions, weights.shape[-1], num_windows), weights.dtype)
        gates = np.empty((*directions, 4 * _HIDDEN, num_windows), weights.dtype)
        cells, hidden = np.zeros((2, *directions, _HIDDEN, num_windows), weights.dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=-2)
        # Sigmoid is a scaled and shifted tanh, so one tanh call covers all four gates.
        sigmoid_gates = gates[..., : 3 * _HIDDEN, :]
        for step_symbols in symbols:
            inputs[..., :_HIDDEN, :] = hidden
            inputs[..., _HIDDEN:-1, :] = self.embeddings.take(
                step_symbols, axis=0
            ).swapaxes(-1, -2)
            np.tanh(np.matmul(weights, inputs, out=gates), out=gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            cells *= forget_gate
            cells += np.multiply(input_gate, candidate, out=hidden)
            np.multiply(output_gate, np.tanh(cells, out=hidden), out=hidden)
            yield inputs, gates, cells, hidden


def may_end_span(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of the windows where a span could end. Texts with none can skip decoding.

    A span's gain per character is bounded by the best tag's advantage over the outside tag, and its
    total gain must exceed the cost of entering the span. There is no exit cost at the end of a text.
    """
    outside = transitions[0, 0]
    inside = transitions[1:, 1:].max()
    min_cost = (
        inside - transitions[0, 1:].max() + min(outside - transitions[1:, 0].max(), 0)
    )
    advantages = scores[:, 1:].max(axis=1) - scores[:, 0] + (inside - outside)
    prefix_sums = np.cumsum(advantages.T, dtype=np.float64)
    gains = prefix_sums - np.minimum(np.minimum.accumulate(prefix_sums), 0)
    return (gains >= min_cost).reshape(advantages.T.shape).any(axis=1)


def decode(
    scores: np.ndarray, window_counts: np.ndarray, transitions: np.ndarray
) -> list[np.ndarray]:
    """Viterbi-decode texts of ``window_counts`` windows each, starting from the outside tag."""
    if not len(window_counts):
        return []
    # Best path score for each window, indexed by the preceding tag and the window's last tag.
    path_scores = transitions[:, :, None] + scores[0]
    for emissions in scores[1:]:
        path_scores = (path_scores[:, :, None] + transitions[:, :, None]).max(
            axis=1
        ) + emissions

    offsets = lengths_to_offsets(window_counts)
    entry_tags, exit_tags = np.zeros((2, offsets[-1]), np.int64)
    for start, end in zip(offsets, offsets[1:]):
        best = path_scores[0, :, start].astype(np.float64)
        backpointers = []
        for window in range(start + 1, end):
            candidates = best[:, None] + path_scores[:, :, window]
            best = candidates.max(axis=0)
            backpointers.append(candidates.argmax(axis=0))
        exit_tags[end - 1] = best.argmax()
        for window in range(end - 1, start, -1):
            entry_tags[window] = exit_tags[window - 1] = backpointers.pop()[
                exit_tags[window]
            ]

    best = transitions[entry_tags].T + scores[0]
    backpointers = []
    for emissions in scores[1:]:
        candidates = best[:, None] + transitions[:, :, None]
        best = candidates.max(axis=0) + emissions
        backpointers.append(candidates.argmax(axis=0).astype(np.int8))
    tags = [exit_tags]
    window_indices = np.arange(len(exit_tags))
    while backpointers:
        tags.append(backpointers.pop()[tags[-1], window_indices])
    return [
        text_tags.ravel()
        for text_tags in np.split(np.column_stack(tags[::-1]), offsets[1:-1])
    ]


def _encode_chars(text: str) -> np.ndarray:
    return _SYMBOL_LOOKUP.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log likelihood and its gradients using scaled forward-backward."""
    scores = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = np.zeros((len(scores) + 1, *scores.shape[1:]))
    forward[0, 0] = 1
    loss = 0.0
    for t, exp_score in enumerate(exp_scores):
        propagated = exp_transitions.T @ forward[t]
        scale = (propagated * exp_score).sum(axis=0)
        exp_score /= scale
        forward[t + 1] = propagated * exp_score
        loss += np.log(scale).sum()
    backward = np.ones_like(exp_scores)
    for t in range(len(scores) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    observed_counts = (
        np.concatenate([forward[:1], one_hot[:-1]]) @ one_hot.swapaxes(1, 2)
    ).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward).swapaxes(1, 2)
    ).sum(axis=0)
    loss -= (one_hot * scores).sum() + (observed_counts * transitions).sum()
    return (
        float(loss),
        forward[1:] * backward - one_hot,
        expected_counts - observed_counts,
    )

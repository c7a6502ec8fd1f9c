"""NumPy training and inference for a byte-level bidirectional GRU (Cho et al., 2014).

Arrays have shape (position, direction, feature, window), so one time step in both directions
over a whole batch of windows takes only a few matrix multiplications.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

EMBEDDING_SIZE = 8
BATCH_SIZE = 64
LEARNING_RATE = 0.04


class Network(NamedTuple):
    """GRU weights. All except the embedding and the bias have one matrix per direction."""

    embedding: np.ndarray
    input: np.ndarray
    gate: np.ndarray
    proposal: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def init_network(n_classes: int, hidden_size: int, rng: np.random.Generator) -> Network:
    """Initialise random weights. One embedding column starts as a constant and acts as the gate bias."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[-1]), shape).astype(np.float32)

    embedding = init_weights(256, EMBEDDING_SIZE)
    embedding[:, 0] = 1
    return Network(
        embedding,
        input=init_weights(2, 3 * hidden_size, EMBEDDING_SIZE),
        gate=init_weights(2, 2 * hidden_size, hidden_size),
        proposal=init_weights(2, hidden_size, hidden_size),
        output=init_weights(2, n_classes, hidden_size),
        bias=np.zeros((n_classes, 1), np.float32),
    )


def predict_positions(
    network: Network, windows: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return probabilities of shape (position, class, window) for byte sequences. Padded positions are zero."""
    mask = _sequence_mask(windows, lengths)
    direction_logits = np.stack(
        [
            network.output @ state
            for _, _, state in _forward_steps(network, windows, mask)
        ]
    )
    return _output_probabilities(network, direction_logits, mask)


def compute_gradients(
    network: Network, windows: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Network:
    """Backpropagate through time, using the mean cross-entropy of all positions against their window's label."""
    mask = _sequence_mask(windows, lengths)
    gates, candidates, states = map(
        np.stack, zip(*_forward_steps(network, windows, mask))
    )
    resets, updates = np.split(gates, 2, axis=2)
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])

    targets = (np.arange(len(network.bias))[:, None] == labels) * mask
    d_logits = (
        _output_probabilities(network, network.output @ states, mask) - targets
    ) / mask.sum()
    d_direction_logits = _stack_bidirectional(d_logits)

    d_gates = 2 * gates * (1 - gates)
    d_candidates = updates * (1 - candidates**2)
    d_state = np.zeros_like(states[0])
    for t in reversed(range(len(states))):
        d_state += network.output.mT @ d_direction_logits[t]
        d_candidates[t] *= d_state
        d_reset_state = network.proposal.mT @ d_candidates[t]
        d_gates[t] *= np.concatenate(
            [
                d_reset_state * prev_states[t],
                d_state * (candidates[t] - prev_states[t]),
            ],
            axis=1,
        )
        d_state = (
            d_state * (1 - updates[t])
            + d_reset_state * resets[t]
            + network.gate.mT @ d_gates[t]
        )

    byte_ids = _stack_bidirectional(windows.T)
    d_input_proj = np.concatenate([d_gates, d_candidates], axis=2)
    d_inputs = (d_input_proj.mT @ network.input).reshape(byte_ids.size, -1)
    return Network(
        embedding=np.stack(
            [np.bincount(byte_ids.ravel(), column, 256) for column in d_inputs.T],
            axis=1,
        ),
        input=(d_input_proj @ network.embedding[byte_ids]).sum(0),
        gate=(d_gates @ prev_states.mT).sum(0),
        proposal=(d_candidates @ (resets * prev_states).mT).sum(0),
        output=(d_direction_logits @ states.mT).sum(0),
        bias=d_logits.sum((0, 2))[:, None],
    )


def train(
    windows: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    seed: int,
) -> Network:
    """Train a network with Adam, using class-balanced batch sampling."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = init_network(len(class_counts), hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    batches = rng.choice(
        len(labels),
        (steps, BATCH_SIZE),
        p=1 / (class_counts[labels] * len(class_counts)),
    )
    for step, batch in enumerate(batches, 1):
        lr = LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        gradients = compute_gradients(
            network, windows[batch], lengths[batch], labels[batch]
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
    return network


def _forward_steps(
    network: Network, windows: np.ndarray, mask: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the gates, candidate state and hidden state at each time step. Padding leaves the state unchanged."""
    hidden_size = network.proposal.shape[-1]
    state = np.zeros((2, hidden_size, len(windows)), network.embedding.dtype)
    for byte_ids, step_mask in zip(
        _stack_bidirectional(windows.T), _stack_bidirectional(mask)
    ):
        input_proj = network.input @ network.embedding.take(byte_ids, axis=0).mT
        gates = network.gate @ state
        gates += input_proj[:, : 2 * hidden_size]
        # Compute the sigmoid via tanh, which is faster in NumPy and does not overflow.
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        update *= step_mask
        candidate = network.proposal @ (reset * state)
        candidate += input_proj[:, 2 * hidden_size :]
        np.tanh(candidate, out=candidate)
        state = state + update * (candidate - state)
        yield gates, candidate, state


def _output_probabilities(
    network: Network, direction_logits: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    scores = direction_logits[:, 0] + direction_logits[::-1, 1]
    scores += network.bias
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= mask / scores.sum(1, keepdims=True)
    return scores


def _sequence_mask(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return (np.arange(windows.shape[1])[:, None, None] < lengths).astype(np.float32)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)

"""Compute the code length of a text in bits by online logistic mixing of bit predictors (Mahoney, 2005).

Each *predictor* has one *slot* per context (the preceding few bytes), plus one per high nibble following that context.
A slot counts the nibbles that followed it in training, which gives the log-odds of each next bit; an unseen context
makes no prediction. A mixer sums the log-odds using the weight set selected by a gate, and an adaptive probability map
calibrates the sum against the accuracy observed so far at that confidence. The weights and the map are reset for each
text and updated block by block, so every text is scored independently.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fitloom.llm.batches import (
    run_start_mask,
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
)

SLOT_CELLS = 16
SLOT_NODES = SLOT_CELLS - 1
# Selects the key bits shared by all slots of a context.
CONTEXT_MASK = -2 * SLOT_CELLS
_PRIOR_COUNT = 0.3
_STEPS_PER_LOGIT = 16
_MAX_LOGIT = 12
_MAP_STEPS_PER_LOGIT = 4
# Initial weights peak at the longest context with a prediction and decay by this factor per step away from it.
_WEIGHT_DECAY = 0.4
_MIXER_RATE, _PRIOR_INFORMATION = 5.0, 400.0
_MAP_RATE, _PRIOR_BYTES = 2.0, 256
_FIRST_BLOCK = 64
_LONGEST_BLOCK = 2048
_BYTES_AT_ONCE = 32_768
# Masks that select a byte and its 0 to 7 preceding bytes.
_CONTEXT_BYTE_MASKS = np.array(
    [2**64 - 2 ** (56 - 8 * order) for order in range(8)], np.uint64
)
# For each nibble: the nodes of a slot's binary tree that predict its four bits, and their signs (-1 for a set bit).
_NIBBLE_NODES = np.array(
    [
        [(SLOT_CELLS + nibble >> 4 - bit) - 1 for bit in range(4)]
        for nibble in range(SLOT_CELLS)
    ]
)
_NIBBLE_SIGNS = np.array(
    [
        [1 - 2 * (nibble >> 3 - bit & 1) for bit in range(4)]
        for nibble in range(SLOT_CELLS)
    ],
    np.int8,
)
_NO_SLOT = 2**63 - 1


class SlotTable(NamedTuple):
    """Sorted slot keys and their `counts_to_log_odds` predictions, ending in an all-zero sentinel for unknown keys."""

    keys: np.ndarray
    predictions: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, predictions: np.ndarray) -> "SlotTable":
        """Build a table by sorting and deduplicating the slots by key."""
        unique_keys, rows = np.unique(keys, return_index=True)
        return cls(
            np.append(unique_keys, _NO_SLOT),
            np.pad(predictions[rows], ((0, 1), (0, 0))),
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key, or -1 if it is missing."""
        rows = np.searchsorted(self.keys, keys)
        return np.where(self.keys[rows] == keys, rows, -1)


@dataclass(frozen=True)
class ContextMixer:
    """A context mixing model with one predictor per context length in `orders` (ascending, in bytes)."""

    orders: tuple[int, ...] = (1, 2, 3, 5)

    def __post_init__(self) -> None:
        are_ascending = [*self.orders] == [
            order for order in range(1, 8) if order in self.orders
        ]
        if not (self.orders and are_ascending):
            raise ValueError("need ascending orders from 1 to 7")

    def grams(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pack each byte and its longest context into an integer n-gram. `offsets` delimits the texts."""
        return _pack_context_bytes(data, offsets) & _CONTEXT_BYTE_MASKS[self.orders[-1]]

    def cells(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return slot keys and their observed nibbles, indexed by n-gram, predictor and nibble position."""
        keys, nibbles = zip(*(_cells(ngrams, order) for order in self.orders))
        return np.stack(keys).transpose(2, 0, 1), np.stack(nibbles).transpose(2, 0, 1)

    def bits(
        self, data: np.ndarray, offsets: np.ndarray, *tables: SlotTable
    ) -> np.ndarray:
        """Return the negative log2 probability of each text.

        Every trained slot that the texts use must appear in exactly one of `tables`.
        """
        ngrams, codes = self._distinct_grams(data, offsets)
        return self._mixed_bits(
            self._look_up(ngrams, tables)[0], codes, offsets, np.diff(offsets)
        )

    def bits_or_missing(
        self, data: np.ndarray, offsets: np.ndarray, table: SlotTable
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score with a partial model, returning `bits`, the missing contexts in text order and their count per text.

        A context is listed once per text, however many of its slots are missing. Texts with missing contexts score NaN.
        """
        ngrams, codes = self._distinct_grams(data, offsets)
        predictions, is_missing = self._look_up(ngrams, [table])
        positions = np.flatnonzero(is_missing.any(axis=(1, 2))[codes])
        text_ids, missing_codes = _distinct_pairs(
            np.searchsorted(offsets, positions, "right") - 1, codes[positions]
        )
        is_context_missing = is_missing[missing_codes].any(axis=2)
        contexts = self.cells(ngrams[missing_codes])[0][..., 0][is_context_missing]
        text_ids, contexts = _distinct_pairs(
            text_ids.repeat(is_context_missing.sum(axis=1)), contexts
        )
        n_missing = np.bincount(text_ids, minlength=len(offsets) - 1)
        bits = self._mixed_bits(
            predictions, codes, offsets, np.where(n_missing, 0, np.diff(offsets))
        )
        return np.where(n_missing, np.nan, bits), contexts, n_missing

    def _distinct_grams(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the n-grams, returning the distinct values and each byte's index into them."""
        encoded = pa.array(self.grams(data, offsets)).dictionary_encode()
        return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()

    def _look_up(
        self, ngrams: np.ndarray, tables: Sequence[SlotTable]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's log-odds for its four observed bits (one byte each) and whether its slot is missing."""
        shape = len(ngrams), len(self.orders), 2
        predictions = np.empty(shape, np.uint32)
        is_missing = np.empty(shape, bool)
        sort_indices = np.argsort(ngrams)
        run_ids = np.empty(len(ngrams), np.intp)
        sorted_ngrams = ngrams[sort_indices]
        for predictor, order in enumerate(self.orders):
            # N-grams that are equal at this order are adjacent after sorting, so each run needs only one lookup.
            is_run_start = run_start_mask(sorted_ngrams & _CONTEXT_BYTE_MASKS[order])
            keys, nibbles = _cells(sorted_ngrams[is_run_start], order)
            logits = np.zeros((*keys.shape, 4), np.int8)
            is_slot_missing = np.ones(keys.shape, bool)
            for table in tables:
                rows = table.find(keys)
                logits += table.predictions.take(
                    rows[..., None] * SLOT_NODES + _NIBBLE_NODES.take(nibbles, axis=0)
                )
                is_slot_missing &= rows < 0
            logits *= _NIBBLE_SIGNS.take(nibbles, axis=0)
            run_ids[sort_indices] = np.cumsum(is_run_start) - 1
            predictions[:, predictor] = logits.view(np.uint32)[..., 0].T.take(
                run_ids, axis=0
            )
            is_missing[:, predictor] = is_slot_missing.T.take(run_ids, axis=0)
        return predictions, is_missing

    def _mixed_bits(
        self,
        predictions: np.ndarray,
        codes: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the code length in bits of the first `lengths` bytes of each text. `codes` indexes `predictions`.

        All log-odds are signed in favour of the observed bit. The gate and the map are symmetric in that sign, so
        this does not leak the label.
        """
        n_texts = len(lengths)
        n_predictors = len(self.orders)
        mixer = _GatedMixer(n_texts, n_predictors)
        calibrator = _AdaptiveProbabilityMap(n_texts)
        nats = np.zeros(n_texts)
        for text_ids, sizes, n_read, rows in _iter_blocks(codes, offsets, lengths):
            logits = (
                predictions.take(rows, axis=0)
                .transpose(1, 2, 0)
                .copy()
                .view(np.int8)
                .reshape(n_predictors, -1, 4)
            )
            inputs = logits.transpose(2, 0, 1).astype(np.float32, "C")
            batch_indices = np.repeat(np.arange(len(text_ids)), sizes)
            nats[text_ids] += calibrator.costs(
                mixer.mix(inputs, text_ids, batch_indices),
                text_ids,
                batch_indices,
                n_read,
            )
        return nats / np.log(2)


class _GatedMixer:
    """A logistic mixer with one weight set per text, nibble position and number of active predictors."""

    def __init__(self, n_texts: int, n_predictors: int):
        predictors, n_active = np.ogrid[1 : n_predictors + 1, : n_predictors + 1]
        raw_weights = _WEIGHT_DECAY ** np.abs(n_active - predictors)
        self._weights = np.tile(
            (raw_weights / raw_weights.sum(axis=0)).astype(np.float32)[:, None],
            (n_texts, 2),
        )
        self._information = np.full(self._weights.shape[1:], _PRIOR_INFORMATION)

    def mix(
        self, inputs: np.ndarray, text_ids: np.ndarray, batch_indices: np.ndarray
    ) -> np.ndarray:
        """Return the mixed log-odds of `inputs` (indexed by bit, predictor and nibble) and update the weights.

        `batch_indices` maps each byte to its text's position in `text_ids`. Each weight set takes a gradient ascent
        step on the log-likelihood of its bits, with a learning rate that decays as squared gradients accumulate.
        """
        weights = self._weights[:, text_ids]
        shape = self._information[text_ids].shape
        gate_offsets = (batch_indices * shape[1] + [[0], [shape[1] // 2]]).ravel()
        gates = gate_offsets + (inputs[0] != 0).view(np.uint8).sum(
            axis=0, dtype=np.uint8
        )
        selected_weights = (
            (weights / _STEPS_PER_LOGIT)
            .reshape(len(weights), -1)
            .take(gates, axis=1, mode="wrap")
        )
        logits = np.einsum("bpk,pk->bk", inputs, selected_weights)
        errors = np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits))
        errors += 1
        gradients = np.einsum(
            "bpk,bk->pk", inputs, np.divide(1 / _STEPS_PER_LOGIT, errors, out=errors)
        )
        run_starts = np.flatnonzero(run_start_mask(gates))
        *gradient_sums, information = (
            np.bincount(
                gates[run_starts], np.add.reduceat(values, run_starts), weights[0].size
            ).reshape(shape)
            for values in (*gradients, np.einsum("pk,pk->k", gradients, gradients))
        )
        self._information[text_ids] += information
        self._weights[:, text_ids] = (
            weights
            + _MIXER_RATE * np.array(gradient_sums) / self._information[text_ids]
        )
        return logits


class _AdaptiveProbabilityMap:
    """Corrects the mixer's overconfidence or underconfidence, per text and confidence level."""

    def __init__(self, n_texts: int):
        self._corrections = np.zeros((n_texts, _MAX_LOGIT), np.float32)

    def costs(
        self,
        logits: np.ndarray,
        text_ids: np.ndarray,
        batch_indices: np.ndarray,
        n_read: int,
    ) -> np.ndarray:
        """Return each text's log loss in nats after calibrating the mixed log-odds, then update the corrections.

        The log-odds are binned, so the loss and the update need only the correct and incorrect counts in each bin.
        """
        n_bins = _MAX_LOGIT * _MAP_STEPS_PER_LOGIT
        bins = (
            np.rint(logits * _MAP_STEPS_PER_LOGIT)
            .astype(np.int32)
            .reshape(-1, len(batch_indices))
        )
        bins += (batch_indices * (2 * n_bins + 1) + n_bins).astype(np.int32)
        counts = np.bincount(
            bins.ravel(), minlength=len(text_ids) * (2 * n_bins + 1)
        ).reshape(len(text_ids), -1)
        n_incorrect = counts[:, n_bins - 1 :: -1]
        n_neutral = counts[:, n_bins]
        n_correct = counts[:, n_bins + 1 :]
        bin_logits = np.arange(1, n_bins + 1) / _MAP_STEPS_PER_LOGIT
        calibrated = bin_logits + self._corrections[text_ids].repeat(
            _MAP_STEPS_PER_LOGIT, axis=1
        )
        probs = 1 / (1 + np.exp(-calibrated))
        residuals = (
            (n_correct - (n_correct + n_incorrect) * probs)
            .reshape(len(text_ids), _MAX_LOGIT, -1)
            .sum(axis=2)
        )
        self._corrections[text_ids] += residuals * (_MAP_RATE / (n_read + _PRIOR_BYTES))
        return n_neutral * np.log(2) + (
            n_incorrect * calibrated - (n_correct + n_incorrect) * np.log(probs)
        ).sum(axis=1)


def counts_to_log_odds(counts: np.ndarray) -> np.ndarray:
    """Convert each slot's counts to the quantised log-odds of a zero bit at each binary tree node, in level order."""
    levels = []
    for bit in range(4):
        log_counts = np.log(
            counts.reshape(-1, 1 << bit, 2, 8 >> bit).sum(axis=3) + _PRIOR_COUNT
        )
        levels.append(
            np.rint((log_counts[..., 0] - log_counts[..., 1]) * _STEPS_PER_LOGIT)
        )
    return np.hstack(levels).clip(-127, 127).astype(np.int8)


def _cells(ngrams: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return slot keys and nibble values, each with one row for high nibbles and one for low nibbles.

    A key packs the order (3 bits), the full context (56 bits) and the high nibble if it is already known (5 bits).
    """
    byte = (ngrams >> 56).view(np.int64)
    context = (ngrams << 8) >> 64 - 8 * order
    keys = (context << 5 | np.uint64(order << 61)).view(np.int64)
    return np.stack([keys, keys | SLOT_CELLS | byte >> 4]), np.stack(
        [byte >> 4, byte & 15]
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sort_indices = np.lexsort((right, left))
    unique_indices = sort_indices[
        run_start_mask(left[sort_indices], right[sort_indices])
    ]
    return left[unique_indices], right[unique_indices]


def _pack_context_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each byte into the top of a uint64, above up to seven preceding bytes from the same text."""
    packed = sliding_uint64_view(np.concatenate([np.zeros(7, np.uint8), data])).copy()
    prefix_lengths = np.minimum(np.diff(offsets), 7)
    packed[concat_ranges(offsets[:-1], prefix_lengths)] &= _CONTEXT_BYTE_MASKS[
        concat_ranges(0, prefix_lengths)
    ]
    return packed


def _iter_blocks(
    values: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, int, np.ndarray]]:
    """Yield (text IDs, block sizes, block end offset, values) for the next block of each text in a batch.

    Block size grows with the number of bytes read, since later updates change the model less.
    """
    pending_ids, n_read = np.flatnonzero(lengths), 0
    while len(pending_ids):
        end = n_read + max(_FIRST_BLOCK, min(n_read // 2, _LONGEST_BLOCK))
        sizes = np.minimum(lengths[pending_ids], end) - n_read
        split_points = 1 + np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // _BYTES_AT_ONCE)
        )
        for text_ids, block_sizes in zip(
            np.split(pending_ids, split_points), np.split(sizes, split_points)
        ):
            yield text_ids, block_sizes, end, values.take(
                concat_ranges(offsets[text_ids] + n_read, block_sizes)
            )
        pending_ids = pending_ids[lengths[pending_ids] > end]
        n_read = end

"""Minimum-cost character alignment (weighted edit distance), vectorised over an Arrow batch of name pairs."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from namesake.functions.subsequence import Texts, to_code_points, ceil_log2

ALIGNMENT_TYPE = "array<struct<one: string, other: string, cost: double>>"
CELLS_PER_BATCH = 1 << 20

# Costs are scaled to integers by this factor, so that equal-cost paths tie exactly.
_FULL_COST = 1000
_GAP = 0
_TAKES_ONE, _TAKES_OTHER, _TAKES_BOTH = 1, 2, 3


class Aligner:
    """Align names using custom edit costs.

    ``costs`` maps character pairs to costs from 0 to 1. An empty string on one side denotes an insertion or
    deletion. Unlisted edits cost 1.
    """

    def __init__(self, costs: Mapping[tuple[str, str], float]):
        costs_by_codes = {
            tuple(ord(char or chr(_GAP)) for char in edit): cost
            for edit, cost in costs.items()
        }
        costs_by_key = {
            min(codes) << 32 | max(codes): round(cost * _FULL_COST)
            for codes, cost in costs_by_codes.items()
        }
        self._changes = pd.Index(list(costs_by_key), np.int64)
        self._costs = np.array([*costs_by_key.values(), _FULL_COST])

    def __call__(self, names: pa.Array, other_names: pa.Array) -> pa.ListArray:
        """Return the aligned character pairs and their costs for each pair of names. Gaps are empty strings."""
        left = to_code_points(names)
        right = to_code_points(other_names)
        bucket_keys = ceil_log2(left.length) << 8 | ceil_log2(right.length)
        traced_steps = [np.empty((3, 0), np.int64)]
        for bucket_key in np.unique(bucket_keys):
            rows = np.flatnonzero(bucket_keys == bucket_key)
            num_cells = (
                len(rows)
                * (left.length[rows].max() + 1)
                * (right.length[rows].max() + 1)
            )
            for batch in np.array_split(
                rows, min(len(rows), num_cells // CELLS_PER_BATCH + 1)
            ):
                traced_steps += self._trace(left.take(batch), right.take(batch), batch)
        steps = np.hstack(traced_steps[::-1])
        row_ids, left_codes, right_codes = steps[:, np.argsort(steps[0], kind="stable")]
        fields = [
            *(codes.astype("<u4").view("<U1") for codes in (left_codes, right_codes)),
            self._cost(left_codes, right_codes) / _FULL_COST,
        ]
        aligned_pairs = pa.StructArray.from_arrays(
            list(map(pa.array, fields)), ["one", "other", "cost"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_ids, np.arange(len(names) + 1)), aligned_pairs
        )

    def _cost(
        self, left_codes: np.ndarray, right_codes: np.ndarray | int
    ) -> np.ndarray:
        keys = np.minimum(left_codes, right_codes).astype(np.int64) << 32 | np.maximum(
            left_codes, right_codes
        )
        return self._costs[self._changes.get_indexer(keys.ravel())].reshape(
            keys.shape
        ) * (left_codes != right_codes)

    def _moves(self, left_codes: np.ndarray, right_codes: np.ndarray) -> np.ndarray:
        """Compute each pair's traceback matrix: the last move on a minimum-cost path to each cell."""
        moves = np.full(
            (left_codes.shape[1] + 1, len(left_codes), right_codes.shape[1] + 1),
            _TAKES_OTHER,
            np.int8,
        )
        distances = insert_costs = np.pad(
            self._cost(right_codes, _GAP).cumsum(axis=1), ((0, 0), (1, 0))
        )
        for chars, row_moves in zip(left_codes.T[:, :, None], moves[1:], strict=True):
            delete_costs = distances + self._cost(chars, _GAP)
            replace_costs = distances[:, :-1] + self._cost(chars, right_codes)
            from_prev_row = np.hstack(
                [delete_costs[:, :1], np.minimum(delete_costs[:, 1:], replace_costs)]
            )
            # Insertions chain along the row. Subtracting their cumulative cost reduces this to a running minimum.
            distances = (
                np.minimum.accumulate(from_prev_row - insert_costs, axis=1)
                + insert_costs
            )
            row_moves[distances == delete_costs] = _TAKES_ONE
            row_moves[:, 1:][distances[:, 1:] == replace_costs] = _TAKES_BOTH
        return moves

    def _trace(
        self, left: Texts, right: Texts, row_ids: np.ndarray
    ) -> list[np.ndarray]:
        """Backtrack all pairs and return their steps in reverse order, each as a row ID and two code points."""
        left_codes, right_codes = (
            side.padded(np.arange(max(1, side.length.max())), _GAP)
            for side in (left, right)
        )
        moves = self._moves(left_codes, right_codes)
        left_pos = left.length.copy()
        right_pos = right.length.copy()
        steps = []
        while len(rows := np.flatnonzero(left_pos + right_pos)):
            move = moves[left_pos[rows], rows, right_pos[rows]]
            consumes_left = move != _TAKES_OTHER
            consumes_right = move != _TAKES_ONE
            chars = (
                left_codes[rows, left_pos[rows] - 1] * consumes_left,
                right_codes[rows, right_pos[rows] - 1] * consumes_right,
            )
            steps.append(np.stack([row_ids[rows], *chars]))
            left_pos[rows] -= consumes_left
            right_pos[rows] -= consumes_right
        return steps

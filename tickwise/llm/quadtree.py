"""Sums over pairs of rows of a sparse matrix, found on quadtrees.

Rows are groups, columns are terms, and a cell is the price of the term in the
group. Most cells are absent and have their row's own price. The matrix is cut
into squares, each the root of a quadtree that marks which quadrants hold any
cell. Two rows' trees are walked together: where both quadrants are empty, the
sum over all of their columns is one product, whatever their size.
"""

from __future__ import annotations

import numpy as np

_AT_ONCE = 1 << 20


def quotients(prices: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The squared difference of two prices over the other one, rounded down."""
    return (prices - others) ** 2 // others


def _levels(present: np.ndarray, side: int) -> list[np.ndarray]:
    """Which cells, 2 x 2 quadrants, 4 x 4 quadrants and so on aren't empty; ``present`` is padded to whole squares."""
    rows, columns = present.shape
    found = [np.zeros((side, -(-columns // side) * side), bool)]
    found[0][:rows, :columns] = present
    while found[-1].shape[0] > 1:
        below = found[-1]
        found.append(below[::2, ::2] | below[1::2, ::2] | below[::2, 1::2] | below[1::2, 1::2])
    return found


def pair_sums(left: np.ndarray, left_absent: np.ndarray, right: np.ndarray, right_absent: np.ndarray) -> np.ndarray:
    """For each row of ``left`` and each of ``right``: the sum of ``quotients`` over all columns.

    Cells are at least 1, or 0 if absent; an absent cell has its row's price in ``left_absent`` or ``right_absent``.
    """
    side = 1 << max(len(left) - 1, len(right) - 1, 0).bit_length()
    # Columns with the same rows present stand together, so that larger quadrants are empty.
    order = np.lexsort(np.concatenate([left > 0, right > 0]))
    left, right = left[:, order], right[:, order]
    trees = _levels(left > 0, side), _levels(right > 0, side)
    squares = trees[0][-1].shape[1]
    absent_in_both = np.zeros((side, side), np.int64)
    sums = np.zeros((len(left), len(right)), np.int64)
    step = max(1, _AT_ONCE // side**3)
    for first in range(0, squares, step):
        column = np.arange(first, min(first + step, squares))
        row, other = np.zeros_like(column), np.zeros_like(column)
        for level in range(len(trees[0]) - 1, -1, -1):
            full = trees[0][level][row, column] | trees[1][level][other, column]
            empty = np.zeros((side >> level, side >> level), np.int64)
            np.add.at(empty, (row[~full], other[~full]), 1 << level)
            absent_in_both += np.repeat(np.repeat(empty, 1 << level, 0), 1 << level, 1)
            row, other, column = row[full], other[full], column[full]
            if level:
                row, other, column = (np.concatenate([2 * at + ((child >> bit) & 1) for child in range(8)])
                                      for bit, at in enumerate((row, other, column)))
        real = (row < len(left)) & (other < len(right))
        row, other, column = row[real], other[real], column[real]
        prices, others = left[row, column], right[other, column]
        prices = np.where(prices > 0, prices, left_absent[row])
        others = np.where(others > 0, others, right_absent[other])
        np.add.at(sums, (row, other), quotients(prices, others))
    absent_in_both = absent_in_both[:len(left), :len(right)] - (squares * side - left.shape[1])
    return sums + absent_in_both * quotients(left_absent[:, None], right_absent[None, :])

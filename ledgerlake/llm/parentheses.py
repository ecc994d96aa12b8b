"""Trees as balanced parentheses.

A node opens, its subtree follows, and it closes. The excess is the number of
parentheses open at a place, so a node closes where the excess first falls below
its own. The least excess of each block, and of ever larger groups of blocks,
leads there without a look at what lies between.
"""

from __future__ import annotations

import numpy as np

#: Parentheses in a block.
BLOCK = 32
#: Nodes whose ends are searched together, which bounds memory.
STEP = 1 << 16


class Parentheses:
    """A tree given by its parentheses, true for opening ones. Nodes are numbered
    as they open, so a subtree is a run of numbers."""

    def __init__(self, opening: np.ndarray):
        self.at = np.flatnonzero(opening)
        blocks = 1 << max(0, (-(-len(opening) // BLOCK) - 1).bit_length())
        excess = np.full(blocks * BLOCK, len(opening) + 1, np.int32)
        excess[:len(opening)] = np.cumsum(np.where(opening, 1, -1))
        self._excess = excess.reshape(blocks, BLOCK)
        self._least = [self._excess.min(1)]  # of blocks, pairs of blocks, and so on
        while len(self._least[-1]) > 1:
            self._least.append(self._least[-1].reshape(-1, 2).min(1))
        #: Whether a node closes as soon as it has opened.
        self.is_leaf = ~np.append(opening, False)[self.at + 1]

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at the given places close."""
        return np.concatenate([self._find_close(at[i:i + STEP]) for i in range(0, len(at), STEP)] or [at])

    def _find_close(self, at: np.ndarray) -> np.ndarray:
        block, place = np.divmod(at, BLOCK)
        below = self._excess[block, place] - 1
        hit = (self._excess[block] <= below[:, None]) & (np.arange(BLOCK) > place[:, None])
        close = block * BLOCK + hit.argmax(1)

        far = np.flatnonzero(~hit.any(1))
        node, below = block[far], below[far]
        level = np.full(len(far), -1)
        for height, least in enumerate(self._least[:-1]):  # up to a group of blocks on the right that goes so low
            right = np.minimum(node + 1, len(least) - 1)
            found = (level < 0) & (node % 2 == 0) & (least[right] <= below)
            level[found] = height
            node = np.where(found, right, np.where(level < 0, node >> 1, node))
        for height in range(len(self._least) - 1, 0, -1):  # and down to its first such block
            down = level == height
            left = 2 * node[down]
            node[down] = left + (self._least[height - 1][left] > below[down])
            level[down] -= 1
        close[far] = node * BLOCK + (self._excess[node] <= below[:, None]).argmax(1)
        return close

    def subtree_ends(self) -> np.ndarray:
        """The number after the last node of each node's subtree."""
        return np.arange(len(self.at)) + (self.find_close(self.at) - self.at + 1) // 2

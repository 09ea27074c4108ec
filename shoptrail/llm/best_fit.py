"""Best-fit-decreasing bin packing, based on Ding et al., "Fewer Truncations Improve Language
Modeling" (2024).
"""

from collections import defaultdict
from collections.abc import Sequence


class OpenWindows:
    """A segment tree of partially filled windows, with one leaf per remaining capacity.

    Each node stores the maximum remaining capacity in its subtree, so lookup time depends on
    the window length rather than the number of windows.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def add(self, window: int, remaining: int) -> None:
        self._with_room[remaining].append(window)
        self._update(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best fit for ``length`` as (window, remaining capacity), or return None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        window = self._with_room[remaining].pop()
        self._update(remaining)
        return window, remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        tree = self._most_room
        tree[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into windows and return the item indices in each window.

    Lengths must be from 1 to ``capacity``. Items of equal length are placed in input order.
    """
    windows, open_windows = [], OpenWindows(capacity)
    for index in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        window, remaining = open_windows.take_tightest(lengths[index]) or (
            len(windows),
            capacity,
        )
        if window == len(windows):
            windows.append([])
        windows[window].append(index)
        if remaining > lengths[index]:
            open_windows.add(window, remaining - lengths[index])
    return windows

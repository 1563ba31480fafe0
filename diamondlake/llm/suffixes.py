"""Suffix arrays by grouping suffixes with equal Lyndon prefixes, in linear space.

The Lyndon prefix of a suffix is its longest prefix that is smaller than all its own suffixes; it
ends where the next smaller suffix begins. Suffixes are grouped by it from right to left, along
these pointers, and the groups are put in the order of their prefixes. The order inside a group is
that of the suffixes behind the prefix. These come earlier in the array, so one sweep from the
smallest suffix on emits every group's order, and nothing is renamed or sorted again.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, count


def lyndon_lengths(text: bytes) -> list[int]:
    """Length of the Lyndon prefix of each suffix."""
    n = len(text)
    lengths = [1] * n
    for i in range(n - 2, -1, -1):
        first, end = text[i], i + 1
        # The next prefix is taken in as long as it is greater; first bytes mostly decide.
        while end < n and (first < text[end] or first == text[end]
                           and text[i:end] < text[end:end + lengths[end]]):
            end += lengths[end]
        lengths[i] = end - i
    return lengths


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order.

    Time and memory also grow with the lengths of the Lyndon prefixes. Joined texts should each
    end in a zero byte, which no Lyndon prefix of another byte reaches across.
    """
    n = len(text)
    lengths = lyndon_lengths(text)
    own = [text[i:i + length] for i, length in enumerate(lengths)]
    sizes = Counter(own)
    prefixes = sorted(sizes)
    group = list(map(dict(zip(prefixes, count())).__getitem__, own))
    free = list(accumulate((sizes[prefix] for prefix in prefixes), initial=0))

    # Suffixes whose Lyndon prefix ends at the same place, as linked lists by that place.
    head, after = [-1] * (n + 1), [-1] * n
    for i, length in enumerate(lengths):
        after[i], head[i + length] = head[i + length], i
    order = [0] * n
    for rank in range(-1, n):
        i = head[n if rank < 0 else order[rank]]
        while i >= 0:
            its = group[i]
            order[free[its]] = i
            free[its] += 1
            i = after[i]
    return order

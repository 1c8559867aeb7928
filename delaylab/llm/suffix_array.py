"""Non-recursive, linear-time suffix array construction by grouping suffixes on Lyndon prefixes.

See Baier, "Linear-time suffix sorting: a new approach for suffix array construction" (2016).
"""

from collections import defaultdict

import numpy as np

from delaylab.llm.arrays import lengths_to_offsets


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes in lexicographic order.

    A suffix that is a prefix of another sorts first.
    """
    group_ids, previous_smaller = _group_by_lyndon_prefix(text)
    return np.array(_order_within_groups(group_ids, previous_smaller)[1:], np.int64)


def _group_by_lyndon_prefix(text: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group id and the nearest smaller suffix to its left (-1 if none).

    A group's id is the lowest rank it occupies. The empty suffix is group 0. As the last list
    element, it also acts as a sentinel for any traversal that reaches index -1.

    Suffixes are initially grouped by first byte, and groups are processed in descending order. When
    a group is processed, its common prefix is the longest Lyndon word starting at each member. That
    word is appended to the prefixes of the members' previous smaller suffixes, which are then split
    into a new group directly above their old one.
    """
    bounds = lengths_to_offsets(np.bincount(text, minlength=256))
    by_first_byte = np.argsort(text, kind="stable").tolist()
    group_ids = [*(bounds[text] + 1).tolist(), 0]
    previous_smaller = [-1] * len(group_ids)
    group_sizes = [0] * len(group_ids)
    members: list[list[int] | None] = [None] * len(group_ids)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end > start:
            members[start + 1], group_sizes[start + 1] = (
                by_first_byte[start:end],
                end - start,
            )

    while members:
        suffixes = members.pop()
        if suffixes is None:
            continue
        current_group = len(members)
        repeat_counts: dict[int, int] = {}
        for suffix in suffixes:
            if group_ids[suffix] == current_group:
                left = suffix - 1
                while group_ids[left] >= current_group:
                    left = previous_smaller[left]
                previous_smaller[suffix] = left
                repeat_counts[left] = repeat_counts.get(left, 0) + 1
        repeat_counts.pop(-1, None)

        subgroups = defaultdict(list)
        for suffix, n_repeats in repeat_counts.items():
            subgroups[n_repeats, group_ids[suffix]].append(suffix)
        # A prefix extended by more repeats of the Lyndon word is larger, so it gets the top ranks.
        for (_, old_group), subgroup in sorted(subgroups.items(), reverse=True):
            group_sizes[old_group] -= len(subgroup)
            new_group = old_group + group_sizes[old_group]
            members[new_group], group_sizes[new_group] = subgroup, len(subgroup)
            for suffix in subgroup:
                group_ids[suffix] = new_group
    return group_ids, previous_smaller


def _order_within_groups(
    group_ids: list[int], previous_smaller: list[int]
) -> list[int]:
    """Sort the members of each group by the suffix that follows their Lyndon prefix.

    That suffix is always smaller, so a single ascending scan reaches it first. The suffixes whose
    prefix ends at a position are the unranked ones on the pointer chain from the previous position.
    """
    order = [len(group_ids) - 1] * len(group_ids)
    next_rank = list(range(len(group_ids)))
    for prefix_end in order:
        suffix = prefix_end - 1
        while group_id := group_ids[suffix]:
            order[next_rank[group_id]] = suffix
            next_rank[group_id] += 1
            group_ids[suffix] = 0
            suffix = previous_smaller[suffix]
    return order

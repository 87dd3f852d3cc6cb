"""Deep-shallow sorting of suffixes.

A multikey quicksort orders the suffixes to a shallow depth, eight bytes at a
time and all open groups side by side. Groups that still tie share a long
prefix; a blind trie orders each of them, comparing every suffix with one
other only.
"""

from __future__ import annotations

import numpy as np


class BlindTrie:
    """A trie that stores only where suffixes branch; equal suffixes share a leaf."""

    def __init__(self, first: bytes, member: int):
        self.root: list = [None, first, [member]]

    def insert(self, suffix: bytes, member: int) -> None:
        """Finds one leaf without looking at skipped bytes, then branches where the suffix leaves it."""
        node = self.root
        while node[0] is not None:
            node = node[1].get(suffix[node[0]]) or next(iter(node[1].values()))
        leaf = node[1]
        if leaf == suffix:
            node[2].append(member)
            return
        depth = next(i for i, (a, b) in enumerate(zip(leaf, suffix)) if a != b)
        parent, node = None, self.root
        while node[0] is not None and node[0] < depth:
            parent, node = node, node[1][suffix[node[0]]]
        new = [None, suffix, [member]]
        if node[0] == depth:
            node[1][suffix[depth]] = new
            return
        branch = [depth, {leaf[depth]: node, suffix[depth]: new}]
        if parent is None:
            self.root = branch
        else:
            parent[1][suffix[parent[0]]] = branch

    def groups(self) -> list[list[int]]:
        """The members of each distinct suffix, in order of the suffixes."""
        out, stack = [], [self.root]
        while stack:
            node = stack.pop()
            if node[0] is None:
                out.append(node[2])
            else:
                stack.extend(node[1][b] for b in sorted(node[1], reverse=True))
        return out


def multikey_quicksort(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes by their first ``depth`` bytes (a multiple of 8), and for each place in it the first place of its tie."""
    words = np.ndarray(len(text) - 7, dtype=">u8", buffer=text, strides=(1,))
    order = np.arange(len(starts))
    tie = np.zeros(len(starts), np.int64)
    at = np.arange(len(starts))
    head = np.zeros(len(starts), np.int64)
    seen = np.zeros(len(starts), np.int64)
    while len(at):
        symbol = words[starts[order[at]] + seen].astype(np.uint64)
        opens = np.flatnonzero(np.r_[True, head[1:] != head[:-1]])
        sizes = np.diff(np.r_[opens, len(at)])
        pivot = np.repeat(symbol[opens + sizes // 2], sizes)
        side = (symbol > pivot).astype(np.int64) - (symbol < pivot) + 1
        group = np.repeat(np.arange(len(opens)), sizes) * 3 + side
        moved = np.argsort(group, kind="stable")
        order[at] = order[at[moved]]
        group, seen = group[moved], seen[moved] + 8 * (side[moved] == 1)
        opens = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        sizes = np.diff(np.r_[opens, len(at)])
        head = np.repeat(at[opens], sizes)
        tie[at] = head
        more = (np.repeat(sizes, sizes) > 1) & (seen < depth)
        at, head, seen = at[more], head[more], seen[more]
    return order, tie


def equal_substrings(text: np.ndarray, starts: np.ndarray, length: int, shallow: int = 24) -> np.ndarray:
    """For each start, a number shared by exactly the starts with the same ``length`` bytes, ascending in sorted order."""
    if not len(starts):
        return np.empty(0, np.int64)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    shallow = min(shallow, length // 8 * 8)
    order, tie = multikey_quicksort(padded, starts, shallow)
    rank = np.empty(len(starts), np.int64)
    rank[order] = tie
    raw = text.tobytes()
    opens = np.flatnonzero(np.r_[True, tie[1:] != tie[:-1]])
    sizes = np.diff(np.r_[opens, len(tie)])
    for lo, n in zip(opens[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        members = order[lo : lo + n].tolist()
        keys = [raw[s : s + length] for s in starts[order[lo : lo + n]].tolist()]
        if keys.count(keys[0]) == n:
            continue
        trie = BlindTrie(keys[0], members[0])
        for key, member in zip(keys[1:], members[1:]):
            trie.insert(key, member)
        place = lo
        for group in trie.groups():
            rank[group] = place
            place += len(group)
    return rank

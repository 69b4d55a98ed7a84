"""A trie of sorted sets for similarity self-joins, or probes with other sets, within one task."""

from collections.abc import Iterator, Sequence

import numpy as np


class _Node:
    """A compressed trie node: a token run shared by all sets in its subtree, plus pruning bounds.

    ``member`` is a representative set, and ``ending`` lists the sets that end at this node. While
    ``is_united`` is true, all sets in the subtree are known to be in one connected component.
    """

    def __init__(self, tokens: np.ndarray, set_id: int, size: int, n_remaining: int):
        self.tokens = tokens
        self.member = set_id
        self.least_size = size
        self.most_rest = n_remaining
        self.children: dict[int, _Node] = {}
        self.ending: list[int] = []
        self.is_united = True

    def split(self, length: int) -> None:
        """Keep the first ``length`` tokens and move the rest, with the subtree, to a new child."""
        child = _Node(
            self.tokens[length:], self.member, self.least_size, self.most_rest - length
        )
        child.children, child.ending, child.is_united = (
            self.children,
            self.ending,
            self.is_united,
        )
        self.tokens, self.children, self.ending = (
            self.tokens[:length],
            {child.tokens[0]: child},
            [],
        )


class SetTrie:
    """An index for finding sets with a Jaccard similarity of at least ``percent`` percent.

    ``tokens[i]`` holds the ascending ranks of the tokens that set ``i`` shares with any other set,
    and ``sizes[i]`` is its total token count. If ``spanning`` is true, a match is reported only when
    it merges two connected components, and subtrees within the probe's component are skipped. A
    cluster of near-duplicates then costs about one path traversal per set instead of one per pair.
    """

    def __init__(
        self,
        tokens: Sequence[np.ndarray],
        sizes: Sequence[int],
        percent: int,
        spanning: bool,
    ):
        self._tokens = tokens
        self._sizes = sizes
        self._percent = percent
        self._spanning = spanning
        self._roots: dict[int, _Node] = {}
        self._parent = list(range(len(sizes)))
        n_ranks = max((ranks[-1] + 1 for ranks in tokens if len(ranks)), default=0)
        self._in_probe = np.zeros(n_ranks, bool)

    def component(self, set_id: int) -> int:
        """Return the union-find root: the smallest id connected to this set so far."""
        while self._parent[set_id] != set_id:
            self._parent[set_id] = self._parent[self._parent[set_id]]
            set_id = self._parent[set_id]
        return set_id

    def insert(self, set_id: int) -> None:
        remaining = self._tokens[set_id]
        size = self._sizes[set_id]
        children = self._roots
        while len(remaining):
            node = children.setdefault(
                remaining[0], _Node(remaining, set_id, size, len(remaining))
            )
            length = min(len(remaining), len(node.tokens))
            mismatches = np.flatnonzero(remaining[:length] != node.tokens[:length])
            prefix_length = int(mismatches[0]) if len(mismatches) else length
            if prefix_length < len(node.tokens):
                node.split(prefix_length)
            node.least_size = min(node.least_size, size)
            node.most_rest = max(node.most_rest, len(remaining))
            node.is_united &= self.component(node.member) == self.component(set_id)
            remaining = remaining[prefix_length:]
            children = node.children
            if not len(remaining):
                node.ending.append(set_id)

    def probe(self, set_id: int) -> list[int]:
        """Return the ids of inserted sets that match this one, and merge their components."""
        self._in_probe[self._tokens[set_id]] = True
        matches = []
        for match_id in self._traverse(set_id):
            min_root, max_root = sorted(
                [self.component(set_id), self.component(match_id)]
            )
            self._parent[max_root] = min_root
            matches.append(match_id)
        self._in_probe[self._tokens[set_id]] = False
        return matches

    def _traverse(self, set_id: int) -> Iterator[int]:
        """Yield matching set ids depth-first, counting a node's overlap once for its whole subtree.

        A subtree is pruned as soon as the remaining tokens on either side cannot raise the overlap
        to the threshold for its smallest set.
        """
        tokens = self._tokens[set_id]
        size = self._sizes[set_id]

        def meets_threshold(overlap: int, other_size: int) -> bool:
            return 100 * overlap >= self._percent * (size + other_size - overlap)

        def is_redundant_edge(other_id: int) -> bool:
            return self._spanning and self.component(other_id) == self.component(set_id)

        stack = [(node, 0) for node in self._roots.values()]
        while stack:
            node, overlap = stack.pop()
            if node.is_united and is_redundant_edge(node.member):
                continue
            n_remaining = len(tokens) - int(tokens.searchsorted(node.tokens[0]))
            if not meets_threshold(
                overlap + min(n_remaining, node.most_rest), node.least_size
            ):
                continue
            overlap += int(np.count_nonzero(self._in_probe[node.tokens]))
            for other_id in node.ending:
                if meets_threshold(
                    overlap, self._sizes[other_id]
                ) and not is_redundant_edge(other_id):
                    yield other_id
            stack.extend((child, overlap) for child in node.children.values())

"""Online Viterbi search for the highest-scoring segmentation of a character stream into pieces.

Only boundaries from which a piece may still be completed are kept, so the window is never longer than the longest
piece. Their backpointer paths form a tree. Dead branches are pruned immediately, and the common prefix of all surviving
paths is final and is emitted (Šrámek, Brejová and Vinař, "On-line Viterbi Algorithm", 2007).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

FORBIDDEN_SCORE = float("-inf")
_TERMINAL_KEY = ""


def build_piece_trie(pieces: Iterable[str]) -> dict:
    """Build a trie of nested dictionaries keyed by character. Terminal nodes store their piece under the empty key."""
    root: dict = {}
    for piece in pieces:
        node = root
        for character in piece:
            node = node.setdefault(character, {})
        node[_TERMINAL_KEY] = piece
    return root


class _LatticeNode:
    """A character boundary, with the last piece and the score of the best path to it."""

    __slots__ = ("previous", "piece", "score", "successors", "in_window")

    def __init__(self, previous: _LatticeNode | None, piece: str, score: float) -> None:
        self.previous = previous
        self.piece = piece
        self.score = score
        self.successors: list[_LatticeNode] = []
        self.in_window = True

    def leave_window(self) -> None:
        """Mark that no more pieces start at this node, and prune the part of its path that no other path uses."""
        self.in_window, node = False, self
        while not (node.in_window or node.successors):
            node.previous.successors.remove(node)
            node = node.previous


def viterbi_segment(
    characters: Iterable[str], trie: dict, score_fn: Callable[[str, str], float]
) -> Iterator[str]:
    """Yield each piece of the best path as soon as it is final. Ties go to the path with the longer last piece.

    A path's score is the sum of `score_fn(previous_piece, piece)`. Every single character counts as a piece, and each
    boundary must have at least one incoming transition that does not score `FORBIDDEN_SCORE`.
    """
    committed = current = _LatticeNode(None, "", 0.0)
    window: list[tuple[_LatticeNode, dict]] = []
    for character in characters:
        predecessor = current
        piece = character
        score = current.score + score_fn(current.piece, character)
        active, expired = [], []
        for start, trie_node in [(current, trie), *window]:
            child = trie_node.get(character)
            if child is None:
                expired.append(start)
                continue
            active.append((start, child))
            if start is not current and _TERMINAL_KEY in child:
                candidate_score = start.score + score_fn(
                    start.piece, child[_TERMINAL_KEY]
                )
                if candidate_score >= score:
                    predecessor = start
                    piece = child[_TERMINAL_KEY]
                    score = candidate_score
        current = _LatticeNode(predecessor, piece, score)
        window = active
        predecessor.successors.append(current)
        for start in expired:
            start.leave_window()
        while not committed.in_window and len(committed.successors) == 1:
            committed = committed.successors[0]
            committed.previous = None
            yield committed.piece

    for start, _ in window:
        start.leave_window()
    while committed.successors:
        committed = committed.successors.pop()
        yield committed.piece

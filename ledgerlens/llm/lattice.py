"""All segmentations of words into subword pieces, weighted and summed.

A word is a path through a lattice whose edges are vocabulary pieces. The forward
recursion adds up the probabilities of all paths in log space; with a backward pass
it also tells how often each piece is used. Whole batches of words go through
the lattice together, so each step is an array operation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: The mark that opens a word in the vocabulary.
OPENING = "▁"
_MARK = OPENING.encode()


@dataclass
class Pieces:
    """Vocabulary pieces as a prefix tree: from `state`, byte b leads to `target` where state * 256 + b is in `edges`."""

    edges: np.ndarray
    target: np.ndarray
    piece: np.ndarray  # of each state, or -1
    weight: np.ndarray  # natural log probability of each piece


def load_pieces(model_file: str) -> Pieces:
    """The pieces of a sentencepiece model, weighted by its scores.

    Scores of a unigram model are log probabilities. Those of a BPE model are negative
    ranks, which are turned into probabilities that fall with the rank, as word frequencies do.
    Every single byte is a piece, so any text has a segmentation.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    names, scores = [], []
    for i in range(model.get_piece_size()):
        if model.is_control(i) or model.is_unknown(i):
            continue
        name = model.id_to_piece(i)
        raw = bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.encode()
        if OPENING not in name[1:]:
            names.append(raw)
            scores.append(-np.inf if model.is_byte(i) else model.get_score(i))
    scores = np.array(scores)
    known = np.isfinite(scores)
    if np.exp(scores[known]).sum() < 0.5:
        scores[known] = -np.log(2 + np.argsort(np.argsort(-scores[known])))
    for byte in sorted({bytes([b]) for b in range(256)} - set(names)):
        names.append(byte)
        scores = np.append(scores, -np.inf)
    scores[~np.isfinite(scores)] = scores[np.isfinite(scores)].min()
    return _tree(names, scores - np.logaddexp.reduce(scores))


def _tree(names: list[bytes], weight: np.ndarray) -> Pieces:
    states: dict[bytes, int] = {b"": 0}
    edges, target = [], []
    for name in names:
        for end in range(1, len(name) + 1):
            if name[:end] not in states:
                states[name[:end]] = len(states)
                edges.append(states[name[: end - 1]] * 256 + name[end - 1])
                target.append(len(states) - 1)
    piece = np.full(len(states), -1)
    # A byte and a one-letter piece may be the same bytes; the heavier one stays.
    for i in np.argsort(weight, kind="stable"):
        piece[states[names[i]]] = i
    order = np.argsort(edges)
    return Pieces(np.array(edges)[order], np.array(target)[order], piece, weight)


class Lattice:
    """The lattices of a batch of words, given as one byte array and each word's start and end in it."""

    def __init__(self, pieces: Pieces, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.pieces = pieces
        size = end - start + len(_MARK)
        self.first = np.cumsum(size + 1) - size - 1  # nodes of a word: one before each byte, one at its end
        self.last = self.first + size
        node = np.repeat(self.first, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        place = node - np.repeat(self.first, size)
        text = np.zeros(int(self.last[-1]) + 1 if len(size) else 0, np.int64)
        text[node] = np.where(
            place < len(_MARK),
            np.frombuffer(_MARK, np.uint8)[np.minimum(place, len(_MARK) - 1)],
            data[np.clip(np.repeat(start, size) + place - len(_MARK), 0, max(len(data) - 1, 0))] if len(data) else 0,
        )
        word_end = np.repeat(self.last, size)
        origin, state, found = node, np.zeros(len(node), np.int64), []
        length = 0
        while len(origin):
            key = state * 256 + text[origin + length]
            at = np.searchsorted(pieces.edges, key).clip(0, len(pieces.edges) - 1)
            on = pieces.edges[at] == key
            origin, word_end, state = origin[on], word_end[on], pieces.target[at[on]]
            length += 1
            whole = pieces.piece[state] >= 0
            found.append((origin[whole], np.full(whole.sum(), length), pieces.piece[state[whole]]))
            on = origin + length < word_end
            origin, word_end, state = origin[on], word_end[on], state[on]
        self.origin, length, self.piece = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
        self.goal = self.origin + length
        # Edges that end at the same place of their words and are equally long never meet, so each group is one step.
        opens = np.zeros(len(text), np.int64)
        opens[node] = np.repeat(self.first, size)
        depth = self.goal - opens[self.origin]
        order = np.lexsort((length, depth))
        self.origin, self.goal, self.piece = self.origin[order], self.goal[order], self.piece[order]
        step = depth[order] * (length.max() + 1 if len(length) else 1) + length[order]
        cuts = np.flatnonzero(np.diff(step)) + 1
        self.groups = list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(step)])) if len(step) else []
        self.nodes = len(text)

    def forward(self) -> np.ndarray:
        """Log probability of reaching each node; at `last`, that of the whole word over all segmentations."""
        weight = self.pieces.weight[self.piece]
        reached = np.full(self.nodes, -np.inf)
        reached[self.first] = 0
        for low, high in self.groups:
            goal = self.goal[low:high]
            reached[goal] = np.logaddexp(reached[goal], reached[self.origin[low:high]] + weight[low:high])
        return reached

    def usage(self, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's log probability, and how often each piece is expected in words that occur `count` times."""
        reached, weight = self.forward(), self.pieces.weight[self.piece]
        ahead = np.full(self.nodes, -np.inf)
        ahead[self.last] = np.log(count) - reached[self.last]
        for low, high in reversed(self.groups):
            origin = self.origin[low:high]
            ahead[origin] = np.logaddexp(ahead[origin], ahead[self.goal[low:high]] + weight[low:high])
        used = np.exp(reached[self.origin] + weight + ahead[self.goal])
        return reached[self.last], np.bincount(self.piece, used, len(self.pieces.weight))

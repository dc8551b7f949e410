"""A causal self-attention language model over a few hundred classes of words, in numpy.

To predict a class, the model attends to up to ``CONTEXT`` places before it. The last place is the query,
every place is a key. A place's weight depends on how the groups of query and key match and on its
distance. Its value is the distribution of what follows its class at about that distance, and the
prediction is the weighted mean of the values.

Everything is learned from sums over texts: counts of pairs give the values, then a pass over the same
texts finds which places foretold what followed. Sums of parts add up to those of the whole, so texts
may lie on many machines.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

CONTEXT, GROUPS = 32, 64
#: Values differ between the place right before, the three before that and the rest.
RANGES = np.array([0, 1, 1, 1] + [2] * (CONTEXT - 4))
#: Places computed at once; their arrays fit in the processor's cache.
BATCH = 8192
#: Smoothing: pairs that count as seen before any text. And the power of each change of the weights.
PRIOR, PACE = 50, 3


def _laid_out(ids: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one row, each behind ``CONTEXT`` places of padding and start, and the places of its ids."""
    before = np.arange(1, len(lengths) + 1) * CONTEXT
    row = np.full(len(ids) + CONTEXT * len(lengths), size + 1)
    row[np.cumsum(lengths) - lengths + before - 1] = size
    places = np.arange(len(ids)) + np.repeat(before, lengths)
    row[places] = ids
    return row, places


def count_pairs(ids: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """By range of distance, class and later class; ``ids`` below ``size`` joins texts of these lengths."""
    row, places = _laid_out(ids, lengths, size)
    width = size + 2
    counts = np.zeros((RANGES[-1] + 1, width * width))
    for lag, near in enumerate(RANGES, 1):
        counts[near] += np.bincount(row[places - lag] * width + ids, minlength=width * width)
    return counts.reshape(-1, width, width)


@dataclass(frozen=True)
class AttentionModel:
    """The last two classes are the start of a text and the padding before it."""

    #: By range of distance, class and next class: a probability.
    values: np.ndarray
    #: Classes with similar values share their queries and keys.
    groups: np.ndarray
    #: Weight by groups of query and key, and by distance.
    match: np.ndarray
    reach: np.ndarray

    def _attend(self, ids: np.ndarray, lengths: np.ndarray):
        """By batch: its ids' part, the weights' total and the prediction, and by distance the pair of
        groups, the weight and its share of the prediction."""
        width = self.values.shape[1]
        row, places = _laid_out(ids, lengths, width - 2)
        group, match = self.groups[row], self.match.ravel()
        values = self.values.reshape(len(self.values), -1)
        for start in range(0, len(ids), BATCH):
            part = slice(start, start + BATCH)
            at, aim = places[part], ids[part]
            query = group[at - 1] * GROUPS
            total, found, terms = np.zeros(len(at), np.float32), np.zeros(len(at), np.float32), []
            for lag, near in enumerate(RANGES, 1):
                key = at - lag
                pair = query + group.take(key)
                weight = match.take(pair)
                weight *= self.reach[lag - 1]
                total += weight
                share = values[near].take(row.take(key) * width + aim)
                share *= weight
                found += share
                terms.append((pair, weight, share))
            yield part, total, found, terms

    def score(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log-probability of each id; ``ids`` joins texts of these lengths."""
        out = np.empty(len(ids))
        for part, total, found, _ in self._attend(ids, lengths):
            out[part] = np.log(found / total)
        return out

    def credit(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Sums of the attention given and of the attention that was right, by pair of groups and by distance."""
        pairs, lags = np.zeros((2, GROUPS * GROUPS)), np.zeros((2, CONTEXT))
        for _, total, found, terms in self._attend(ids, lengths):
            for lag, (pair, *both) in enumerate(terms):
                for side, (part, whole) in enumerate(zip(both, (total, found), strict=True)):
                    part /= whole
                    pairs[side] += np.bincount(pair, part, GROUPS * GROUPS)
                    lags[side, lag] += part.sum(dtype=float)
        return np.hstack((pairs, lags))

    def learned(self, credit: np.ndarray) -> AttentionModel:
        """The model with more weight where attention was right."""
        given, right = credit + PRIOR
        change = np.clip((right / given)**PACE, 0.1, 10)
        match = np.clip(self.match * change[:-CONTEXT].reshape(self.match.shape), 1e-3, 1e3)
        match[:, -1] = 0
        reach = np.clip(self.reach * change[-CONTEXT:], 1e-3, 1e3)
        return replace(self, match=match.astype(np.float32), reach=reach.astype(np.float32))


def from_counts(counts: np.ndarray) -> AttentionModel:
    """Values from counted pairs, and equal attention to all places of a text."""
    usual = counts[0].sum(0) + 0.5
    usual[-2:] = 0  # nothing is followed by a start
    usual /= usual.sum()
    values = (counts + PRIOR * usual) / (counts.sum(2, keepdims=True) + PRIOR)
    match = np.ones((GROUPS, GROUPS), np.float32)
    match[:, -1] = 0  # padding gets no attention
    return AttentionModel(values.astype(np.float32), _groups(np.sqrt(values[-1]), counts[0].sum(1)), match,
                          np.ones(CONTEXT, np.float32))


def _groups(points: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """K-means from the most frequent classes; the padding is the last group."""
    centres = points[np.argsort(-counts[:-1], kind="stable")[:GROUPS - 1]].copy()
    for _ in range(10):
        own = (points @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        for k in range(len(centres)):
            if (own == k).any():
                centres[k] = np.average(points[own == k], axis=0, weights=counts[own == k] + 1)
    own[-1] = GROUPS - 1
    return own


def train(texts: list[np.ndarray], vocabulary: int, steps: int = 1) -> AttentionModel:
    """Fit on texts of ids below ``vocabulary``, with ``steps`` passes for the attention."""
    ids = np.concatenate([np.empty(0, np.int64), *texts]).astype(np.int64)
    lengths = np.array([len(text) for text in texts], np.int64)
    model = from_counts(count_pairs(ids, lengths, vocabulary))
    for _ in range(steps):
        model = model.learned(model.credit(ids, lengths))
    return model

"""A small causal self-attention language model over token ids, trained in NumPy.

Ids are grouped by what stands next to them, and the frequent ones form classes of their own within
their group.  Attention over the classes of earlier tokens predicts the next group; how often the
class before is followed by each class tells the class within that group; and counts over the whole
training corpus give each id's share of its class.  Together they are a probability for every id.

The network learns in rounds: from common weights, each task trains on its own share of the texts,
and the mean of what the tasks arrive at starts the next round.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from starmart.llm.texts import ranges, segment_sums

GROUPS = 32
# One for each of the most frequent ids, and one for the rest of every group.
CLASSES = 2048
WIDTH = 12
# Weight of a class's plain share of its group beside the counts after one class.
PRIOR = 20
# Tokens per context window, and how many of them only serve as context after the first window.
WINDOW, OVERLAP = 32, 4
# Windows of one training step, step size, and steps that a small corpus is repeated for.
BATCH, RATE, STEPS = 96, 0.01, 1000
# Neighbouring ids by which ids are told apart, and columns of an id's profile: what comes before it
# and what comes after, each with one for all other ids.
PROFILE = 512
COLUMNS = 2 * (PROFILE + 1)
# Profiles compared and windows scored at once.
COMPARED = 4096
SCORED = 64
# Weights changed at once.
STRETCH = 1 << 13
# Scores are kept within this, so that their exponentials fit single precision.
LIMIT = 40
# Places that each place of a window attends to: itself and those before it.
SEEN = np.tri(WINDOW, dtype=np.float32)


def profile_columns(counts: np.ndarray) -> np.ndarray:
    """Each id's column as a neighbour: one for each of the most frequent ids, one for the rest."""
    column = np.full(len(counts), PROFILE)
    usual = np.argsort(-counts, kind="stable")[:PROFILE]
    column[usual] = np.arange(len(usual))
    return column


def neighbour_codes(ids: np.ndarray, starts: np.ndarray, column: np.ndarray) -> np.ndarray:
    """``id * COLUMNS`` plus the column of a neighbour, for both neighbours of all tokens of texts."""
    inside = np.ones(len(ids) + 1, bool)
    inside[starts] = False
    right = np.flatnonzero(inside[:len(ids)])
    before, after = ids[right - 1], ids[right]
    return np.concatenate([after * COLUMNS + column[before],
                           before * COLUMNS + PROFILE + 1 + column[after]])


def group_ids(codes: np.ndarray, times: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Group of every id, by k-means over its neighbours.

    ``times`` says how often each of the distinct neighbour ``codes`` occurs, and ``counts`` how often
    each id does.  Ids that occur fewer than 5 times share the last group.
    """
    often = np.flatnonzero(counts >= 5)
    out = np.full(len(counts), GROUPS - 1)
    if len(often) < GROUPS:
        out[often] = np.arange(len(often)) % GROUPS
        return out
    row = np.full(len(counts), -1)
    row[often] = np.arange(len(often))
    # Half precision, as there is a profile for nearly every id of the vocabulary.
    profile = np.zeros((len(often), COLUMNS), np.float16)
    total = np.maximum(np.bincount(codes // COLUMNS, times, len(counts)), 1)
    for i in range(0, len(codes), 1 << 20):
        own, at = np.divmod(codes[i:i + (1 << 20)].astype(np.int64), COLUMNS)
        known = row[own] >= 0
        share = np.sqrt(times[i:i + (1 << 20)] / total[own])
        profile[row[own[known]], at[known]] = share[known]
    weight = counts[often].astype(np.float64)
    centres = profile[np.argsort(-weight, kind="stable")[:GROUPS - 1]].astype(np.float32)
    nearest = np.zeros(len(often), np.int64)
    for _ in range(20):
        sums, sizes = np.zeros(centres.shape), np.zeros(len(centres))
        for i in range(0, len(often), COMPARED):
            part = profile[i:i + COMPARED].astype(np.float32)
            found = (part @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
            member = np.zeros((len(part), len(centres)), np.float32)
            member[np.arange(len(part)), found] = weight[i:i + COMPARED] / weight.max()
            sums += member.T @ part
            sizes += member.sum(axis=0)
            nearest[i:i + COMPARED] = found
        filled = sizes > 0
        centres[filled] = sums[filled] / sizes[filled, None]
    out[often] = nearest
    return out


def class_ids(groups: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of every id, and the group of every class."""
    classes = groups.copy()
    alone = np.argsort(-counts, kind="stable")[:CLASSES - GROUPS]
    classes[alone] = GROUPS + np.arange(len(alone))
    group_of = np.arange(CLASSES) % GROUPS
    group_of[classes[alone]] = groups[alone]
    return classes, group_of


def class_pairs(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each token's pair code ``before * CLASSES + class``; ``before`` is ``CLASSES`` at a text's start."""
    before = np.concatenate([[CLASSES], classes[:-1]])[:len(classes)]
    before[starts[:-1][np.diff(starts) > 0]] = CLASSES
    return before * CLASSES + classes


def _within_group(pairs: np.ndarray, plain: np.ndarray, group_of: np.ndarray) -> np.ndarray:
    """Log10 probability of a class within its group, for every class before it.

    ``pairs`` counts pair codes and ``plain`` holds each class's share of its group.
    """
    table = pairs.reshape(CLASSES + 1, CLASSES).astype(np.float32)
    member = np.zeros((CLASSES, GROUPS), np.float32)
    member[np.arange(CLASSES), group_of] = 1
    of_group = table @ member
    table += PRIOR * plain.astype(np.float32)
    table /= (of_group + PRIOR)[:, group_of]
    return np.log10(np.maximum(table, 1e-30, out=table), out=table)


def first_weights() -> dict[str, np.ndarray]:
    """Weights of the network before training."""
    rng = np.random.default_rng(7)
    size = {"token": (CLASSES + 1, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH),
            "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "direct": (CLASSES + 1, GROUPS),
            "out": (WIDTH, GROUPS)}
    weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in size.items()}
    # A class's vector and its direct scores lie side by side, as they are looked up and changed together.
    by_class = np.concatenate([weights.pop("token"), 0 * weights.pop("direct")], axis=1)
    return {"class": by_class} | weights


def trained(weights: dict[str, np.ndarray], texts: Iterable[tuple[np.ndarray, np.ndarray]],
            group_of: np.ndarray, rate: float, repeats: int) -> tuple[dict[str, np.ndarray], int]:
    """Weights after training on all windows of ``texts``, each ``repeats`` times, and their number.

    ``texts`` gives the classes of several texts in a row and where each begins and ends.
    """
    rng = np.random.default_rng(7)
    # All weights lie in one array, which the steps change at once.
    flat = np.concatenate([w.ravel() for w in weights.values()])
    cuts = np.cumsum([w.size for w in weights.values()])[:-1]
    weights = {k: part.reshape(w.shape) for (k, w), part in zip(weights.items(), np.split(flat, cuts))}
    moment, spread = np.zeros_like(flat), np.zeros_like(flat)
    step = windows = 0
    for classes, starts in texts:
        inputs, targets, scored = _windows(classes, starts)[:3]
        targets = group_of[targets]
        windows += len(inputs)
        for _ in range(repeats if len(inputs) else 0):
            for chosen in np.array_split(rng.permutation(len(inputs)), -(-len(inputs) // BATCH)):
                step += 1
                found = _gradient(weights, inputs[chosen], targets[chosen], scored[chosen])
                gradient = np.concatenate([found[k].ravel() for k in weights])
                _step(flat, gradient, moment, spread, rate, step)
    return weights, windows


def _step(weights: np.ndarray, gradient: np.ndarray, moment: np.ndarray, spread: np.ndarray,
          rate: float, number: int) -> None:
    """Change ``weights`` by the Adam step of this ``number``, a stretch at a time that stays in the cache.

    ``moment`` and ``spread`` are sums, 10 and 100 times the means, which saves scaling the gradients.
    """
    scale = ((1 - 0.99 ** number) / 0.01) ** 0.5
    for i in range(0, len(weights), STRETCH):
        part = slice(i, i + STRETCH)
        new, first, second = gradient[part], moment[part], spread[part]
        first *= np.float32(0.9)
        first += new
        new *= new
        second *= np.float32(0.99)
        second += new
        np.sqrt(second, out=new)
        new += np.float32(1e-8 * scale)
        np.divide(first, new, out=new)
        new *= np.float32(rate * 0.1 * scale / (1 - 0.9 ** number))
        weights[part] -= new


@dataclass
class AttentionModel:
    """Class of each id, group of each class, log10 shares of ids in classes and of classes in
    groups, and the weights of the network."""

    classes: np.ndarray
    group_of: np.ndarray
    shares: np.ndarray
    within: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(cls, weights: dict[str, np.ndarray], counts: np.ndarray, classes: np.ndarray,
            group_of: np.ndarray, pairs: np.ndarray) -> AttentionModel:
        """Join the trained ``weights`` with ``counts`` of all ids and ``pairs`` of all class pairs
        in the training corpus."""
        smoothed = counts + 0.5
        sizes = np.bincount(classes, smoothed, CLASSES)
        shares = np.log10(smoothed / sizes[classes])
        plain = sizes / np.maximum(np.bincount(group_of, sizes, GROUPS), 0.5)[group_of]
        return cls(classes, group_of, shares, _within_group(pairs, plain, group_of), weights)

    def score(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log10 probability of each text, every token scored once from the tokens before it."""
        classes = self.classes[ids]
        inputs, targets, scored, text = _windows(classes, starts)
        targets = self.group_of[targets]
        total = np.zeros(len(starts) - 1)
        for i in range(0, len(inputs), SCORED):
            part = slice(i, i + SCORED)
            at = np.flatnonzero(scored[part])
            logits = _forward(self.weights, inputs[part], at)[-1]
            wanted = logits[np.arange(len(at)), targets[part].ravel()[at]]
            sums = np.exp(logits, out=logits) @ np.ones(GROUPS, np.float32)
            total += np.bincount(text[part][at // WINDOW], wanted - np.log(sums), len(total))
        known = self.shares[ids] + self.within.ravel()[class_pairs(classes, starts)]
        return total / np.log(10) + segment_sums(known, starts)


def _windows(classes: np.ndarray, starts: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets, whether a place is scored, and the text, for all windows of all texts.

    A text's first input is a begin sign.  Windows overlap, and every target is scored in one.
    """
    sizes = np.diff(starts)
    per_text = np.where(sizes > 0, 1 + -(-np.maximum(sizes - WINDOW, 0) // (WINDOW - OVERLAP)), 0)
    text = np.repeat(np.arange(len(sizes)), per_text)
    number = ranges(np.zeros(len(sizes), np.int64), per_text)
    place = number[:, None] * (WINDOW - OVERLAP) + np.arange(WINDOW)
    inside = place < sizes[text][:, None]
    at = np.minimum(place, sizes[text][:, None] - 1) + starts[text][:, None]
    targets = classes[at]
    inputs = np.where(place == 0, CLASSES, classes[np.maximum(at - 1, 0)])
    scored = inside & ((np.arange(WINDOW) >= OVERLAP) | (number == 0)[:, None])
    return inputs, targets, scored, text


def _products(w: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Query times key and value times output weights, with a row, and a column for places, of zeros.

    Only these products meet the places of a window, so no place needs a query, key or value of its own.
    """
    match = np.zeros((WIDTH + 1, WIDTH + 1), np.float32)
    np.matmul(w["query"] * np.float32(WIDTH ** -0.5), w["key"].T, out=match[:WIDTH, :WIDTH])
    out = np.zeros((WIDTH + 1, GROUPS), np.float32)
    np.matmul(w["value"], w["out"], out=out[:WIDTH])
    return match, out


def _forward(w: dict[str, np.ndarray], inputs: np.ndarray, at: np.ndarray | slice) -> tuple[np.ndarray, ...]:
    """Vectors, the same by column, what they ask for, attention and its sums, what all places gather,
    and for the places ``at`` of all windows in a row the scores of the next group.

    Vectors end with a one, so that a product with them also gives sums.
    """
    match, out = _products(w)
    own = w["class"].take(inputs.ravel(), axis=0)
    x = np.ones((*inputs.shape, WIDTH + 1), np.float32)
    np.add(own[:, :WIDTH].reshape(*inputs.shape, WIDTH), w["place"], out=x[..., :WIDTH])
    columns = np.ascontiguousarray(x.transpose(0, 2, 1))
    asked = (x.reshape(-1, WIDTH + 1) @ match).reshape(x.shape)
    attention = asked @ columns
    np.clip(attention, -LIMIT, LIMIT, out=attention)
    np.exp(attention, out=attention)
    attention *= SEEN
    gathered = attention @ x
    sums = gathered[..., WIDTH:].copy()
    gathered /= sums
    logits = gathered.reshape(-1, WIDTH + 1)[at] @ out
    logits += own[at, WIDTH:]
    np.clip(logits, -LIMIT, LIMIT, out=logits)
    return x, columns, asked, attention, sums, gathered, logits


def _gradient(w: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray
              ) -> dict[str, np.ndarray]:
    """Gradient of the mean cross-entropy over scored places."""
    x, columns, asked, attention, sums, gathered, logits = _forward(w, inputs, slice(None))
    match, out = _products(w)
    share = scored.ravel() / np.float32(scored.sum())
    chances = np.exp(logits, out=logits)
    # Gradients by place: of its class's vector, then of its class's direct scores.
    by_place = np.empty((inputs.size, WIDTH + GROUPS), np.float32)
    error = by_place[:, WIDTH:]
    np.multiply(chances, (share / (chances @ np.ones(GROUPS, np.float32)))[:, None], out=error)
    by_place.ravel()[np.arange(WIDTH, by_place.size, WIDTH + GROUPS) + targets.ravel()] -= share
    of_out = (gathered.reshape(-1, WIDTH + 1).T @ error)[:WIDTH]
    of_gathered = (error @ out.T).reshape(x.shape)
    # The last column takes off what a higher sum of attention costs.
    of_gathered[..., WIDTH] = -np.einsum("ijk,ijk->ij", of_gathered, gathered)
    of_gathered /= sums
    of_scores = of_gathered @ columns
    of_scores *= attention
    found = of_scores @ x
    of_match = (x.reshape(-1, WIDTH + 1).T @ found.reshape(-1, WIDTH + 1))[:WIDTH, :WIDTH]
    of_match *= np.float32(WIDTH ** -0.5)
    of_x = attention.transpose(0, 2, 1) @ of_gathered
    of_x += of_scores.transpose(0, 2, 1) @ asked
    of_x += (found.reshape(-1, WIDTH + 1) @ match.T).reshape(x.shape)
    by_place[:, :WIDTH] = of_x.reshape(-1, WIDTH + 1)[:, :WIDTH]
    return {"class": _class_sums(by_place, inputs.ravel().astype(np.uint16)),
            "place": of_x.sum(axis=0)[:, :WIDTH], "query": of_match @ w["key"], "key": of_match.T @ w["query"],
            "value": of_out @ w["out"].T, "out": w["value"].T @ of_out}


def _class_sums(rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Sum of the rows of every input class.

    Rows of one class are summed as neighbours, which is faster than one by one, and columns in pairs.
    """
    order = np.argsort(classes, kind="stable")
    classes = classes[order]
    firsts = np.flatnonzero(np.concatenate([[True], classes[1:] != classes[:-1]]))
    out = np.zeros((CLASSES + 1, rows.shape[1]), np.float32)
    out[classes[firsts]] = np.add.reduceat(rows[order].view(np.complex64), firsts).view(np.float32)
    return out

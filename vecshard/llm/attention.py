"""A small causal self-attention language model over subword ids, in NumPy.

One attention head looks back over a window; the next id's class comes from a softmax
over a few classes of ids, and the id itself from what follows the last two ids within
that class. Key, query and value of an id are table rows, so scoring is gathers and small
matrix products.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np

from vecshard.llm.text import mix

WINDOW = 32
STRIDE = 16
WIDTH = 8
CLASSES = 48
NEIGHBOURS = 256
BATCH = 192
AT_ONCE = 24
BASE_PART = np.float32(0.01)  # of each chance of a class, so much is its share in the corpus
TABLES = ("query", "key", "value")
WEIGHTS = (*TABLES, "distance", "out")
DISCOUNT = 0.75
_BITS, _ID = np.uint64(16), np.uint64(0xFFFF)


def sequences(ids: np.ndarray, sizes: np.ndarray, order: int = 2) -> np.ndarray:
    """Each id with the ``order`` ids before it in its text, 16 bits each, the id lowest. Before a text come end ids."""
    out, starts = ids.astype(np.uint64), np.cumsum(sizes) - sizes
    for back in range(1, order + 1):
        before = np.concatenate([np.zeros(back, np.uint64), ids[:-back].astype(np.uint64)])[: len(ids)]
        for k in range(back):
            before[(starts + k)[starts + k < len(ids)]] = 0
        out |= before << np.uint64(16 * back)
    return out


class KeyTable:
    """Places of distinct 64-bit keys, found by hash slots of about one key each."""

    def __init__(self, keys: np.ndarray):
        self.shift = np.uint64(64 - max(1, len(keys).bit_length()))
        slots = self._slot(keys)
        self.order = np.argsort(slots, kind="stable")
        self.first = np.searchsorted(slots[self.order], np.arange((1 << 64 - int(self.shift)) + 1)).astype(np.int32)
        self.keys = np.append(keys[self.order], np.uint64(0))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key, its place in ``order`` and whether it is there at all."""
        slots = self._slot(keys)
        at, ends = self.first[slots], self.first[slots + 1]
        found = (self.keys[at] == keys) & (at < ends)
        left = np.flatnonzero(~found & (at + 1 < ends))
        while len(left):
            at[left] += 1
            same = self.keys[at[left]] == keys[left]
            found[left[same]] = True
            left = left[~same & (at[left] + 1 < ends[left])]
        return at, found


@dataclass
class Shares:
    """Chance of an id within its class, whatever came before."""

    share: np.ndarray

    def chance(self, keys: np.ndarray) -> np.ndarray:
        return self.share[keys & _ID]


class Continuations:
    """Chance of an id within its class after the last ids, from counts of :func:`sequences`.

    Every count gives up ``DISCOUNT``. What a class gains by that after some ids goes to
    all its ids by their chance after fewer ids.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, order: int, classes: np.ndarray, shorter: "Shares | Continuations"):
        self.classes, self.shorter = classes.astype(np.uint64), shorter
        self.known = np.uint64((1 << 16 * (order + 1)) - 1)
        groups, own = np.unique(self._group(keys), return_inverse=True)
        total = np.bincount(own, counts)
        rest = DISCOUNT * np.bincount(own) / total
        chances = (counts - DISCOUNT) / total[own] + rest[own] * shorter.chance(keys)
        self.keys, self.groups = KeyTable(keys), KeyTable(groups)
        self.chances, self.rest = (np.append(v[t.order], 1).astype(np.float32) for v, t in ((chances, self.keys), (rest, self.groups)))

    def _group(self, keys: np.ndarray) -> np.ndarray:
        return keys >> _BITS << _BITS | self.classes[keys & _ID]

    def chance(self, keys: np.ndarray) -> np.ndarray:
        keys = keys & self.known
        at, found = self.keys.find(keys)
        out, new = self.chances[at], np.flatnonzero(~found)
        at, found = self.groups.find(self._group(keys[new]))
        out[new] = np.where(found, self.rest[at], 1) * self.shorter.chance(keys[new])
        return out


@dataclass
class AttentionModel:
    query: np.ndarray     # ids x width
    key: np.ndarray       # ids x width
    value: np.ndarray     # ids x width
    distance: np.ndarray  # window: how much a place so far back counts
    out: np.ndarray       # 2 * width + 1 x classes: from what was looked up, the last id and a constant
    classes: np.ndarray   # class of each id
    base: np.ndarray      # share of each class in the training corpus
    within: Shares | Continuations | None  # chance of each id within its class; without it, classes are scored

    def score(self, ids: np.ndarray, sizes: np.ndarray, block: int = 1024) -> np.ndarray:
        """log10 chance of each text. ``ids`` holds the texts one after another, each with its end id.

        Texts are cut into pieces of half a window. A window is a piece and the one before
        it; only the ids of its later piece are predicted, each from the window up to
        itself. So every id is scored once and sees at least half a window of its text, or
        all of it. A text begins as after an end id.
        """
        pieces = -(-sizes // STRIDE)
        ends = np.cumsum(pieces)
        places = np.arange(len(ids)) + np.repeat((ends - pieces) * STRIDE - np.cumsum(sizes) + sizes, sizes)
        wanted, seen = np.zeros((2, int(ends[-1]) * STRIDE), np.int64) if len(ends) else np.zeros((2, 0), np.int64)
        wanted[places], seen[places[1:]] = ids, ids[:-1]
        seen[(ends - pieces) * STRIDE] = 0
        real = np.zeros(len(wanted), bool)
        real[places] = True
        follows = np.ones(len(wanted) // STRIDE, np.float32)
        follows[ends - pieces] = 0
        age = np.arange(STRIDE)[:, None] + STRIDE - np.arange(WINDOW)[None, :]
        bias = np.where(age >= 0, np.exp(self.distance[np.clip(age, 0, WINDOW - 1)]), 0).astype(np.float32)
        total = np.zeros(len(follows))
        for at in range(0, len(follows), block):
            low, high = at * STRIDE, min(at + block, len(follows)) * STRIDE
            now, past = seen[low:high], np.concatenate([seen[max(low - STRIDE, 0): low] if at else seen[:STRIDE], seen[low:high]])
            keys, values = (t[past].reshape(-1, STRIDE, WIDTH) for t in (self.key, self.value))
            weight = self.query[now].reshape(-1, STRIDE, WIDTH) @ np.concatenate([keys[:-1], keys[1:]], axis=1).transpose(0, 2, 1)
            np.exp(np.minimum(weight, 60, out=weight), out=weight)
            weight *= bias
            weight[:, :, :STRIDE] *= follows[at: at + block, None, None]
            found = weight @ np.concatenate([values[:-1], values[1:]], axis=1)
            found /= weight.sum(2, keepdims=True) + np.float32(1e-30)
            logits = found.reshape(-1, WIDTH) @ self.out[:WIDTH] + self._last[now]
            target = wanted[low:high]
            own = self.classes[target]
            np.exp(np.minimum(logits, 80, out=logits), out=logits)
            chance = np.log10((1 - BASE_PART) * logits[np.arange(len(logits)), own] / logits.sum(1) + BASE_PART * self.base[own])
            total[at: at + block] = np.where(real[low:high], chance, 0).reshape(-1, STRIDE).sum(1, dtype=float)
        if not len(ends):
            return total
        if self.within is None:
            return np.add.reduceat(total, ends - pieces)
        within = np.log10(self.within.chance(sequences(ids, sizes)))
        return np.add.reduceat(total, ends - pieces) + np.add.reduceat(within, np.cumsum(sizes) - sizes)

    def __post_init__(self):
        self._last = (self.value @ self.out[WIDTH: 2 * WIDTH] + self.out[-1]).astype(np.float32)


def common_ids(counts: np.ndarray) -> np.ndarray:
    """For each id its column among ``NEIGHBOURS``: one for each very frequent id, the last for all others."""
    common = np.argsort(-counts, kind="stable")[: NEIGHBOURS - 1]
    column = np.full(len(counts), NEIGHBOURS - 1, np.uint64)
    column[common] = np.arange(len(common))
    return column


def neighbour_cells(pairs: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Cells of a table of ids by neighbours, before and after them, that each of the ``pairs`` (:func:`sequences` of order 1) counts in."""
    before, own, width = pairs >> _BITS & _ID, pairs & _ID, np.uint64(2 * NEIGHBOURS)
    return np.concatenate([own * width + column[before], before * width + np.uint64(NEIGHBOURS) + column[own]])


def id_classes(cells: np.ndarray, times: np.ndarray, counts: np.ndarray, classes: int = CLASSES, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Group ids that follow similar ids, by weighted k-means over how often each of the :func:`neighbour_cells` occurs.

    Ids without neighbours join the class whose ids have the most varied ones.
    """
    rng, seen = np.random.default_rng(seed), np.flatnonzero(counts)
    if not len(seen):
        return np.zeros(len(counts), np.int64)
    table = np.zeros((len(counts), 2 * NEIGHBOURS), np.float32)
    np.add.at(table.ravel(), cells.astype(np.int64), np.asarray(times, np.float32))
    table /= table.sum(1, keepdims=True).clip(1)
    np.sqrt(table, out=table)
    weight = counts.astype(np.float32)
    start = np.sqrt(weight[seen].astype(float))
    centres = table[rng.choice(seen, min(classes, len(seen)), replace=False, p=start / start.sum())]
    for _ in range(rounds):
        nearest = (table @ centres.T - 0.5 * (centres**2).sum(1)).argmax(1)
        for k in np.unique(nearest[seen]):
            own = seen[nearest[seen] == k]
            centres[k] = weight[own] @ table[own] / weight[own].sum()
    return nearest


def fit_attention(ids: np.ndarray, counts: np.ndarray, followed: tuple = (), classes: np.ndarray | None = None, steps: int = 1500, batch: int = BATCH, seed: int = 11) -> AttentionModel:
    """Train on some ids; :func:`train_further` goes on with others.

    Counts over the whole training corpus give each id's chance in its class: ``counts``
    of ids, and ``followed``, the keys and counts of :func:`sequences` of order 1, 2 and so on.
    ``classes`` come from ``ids`` if not given.
    """
    rng, size = np.random.default_rng(seed), len(counts)
    if classes is None:
        cells = neighbour_cells(sequences(ids, np.array([len(ids)]), 1), common_ids(counts))
        classes = id_classes(cells, np.ones(len(cells)), counts)
    smooth = counts + 0.5
    base = np.bincount(classes, smooth, CLASSES)
    within = Shares(smooth / base[classes])
    for order, (keys, times) in enumerate(followed, 1):
        within = Continuations(keys, times, order, classes, within)
    init = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    p = {"query": init(size, WIDTH), "key": init(size, WIDTH), "value": init(size, WIDTH),
         "distance": -0.3 * np.arange(WINDOW, dtype=np.float32), "out": init(2 * WIDTH + 1, CLASSES)}
    p["out"][-1] = np.where(base > 0, np.log(np.maximum(base, 0.5) / base.sum()), -1e4)  # a class without ids gets no chance
    if len(ids) > WINDOW + 1:
        rate = lambda t: 0.02 * min(1, t / 20) * (1 - 0.9 * t / steps)
        _descend(p, classes, ((ids, rng.integers(0, len(ids) - WINDOW, batch), rate(t)) for t in range(1, steps + 1)))
        met = np.bincount(ids, minlength=size)
        of_class = np.bincount(classes, met, CLASSES)
        new = (met == 0) & (of_class[classes] > 0)
        for k in TABLES:  # ids not met yet start with the mean weights of their class
            means = np.stack([np.bincount(classes, met * column, CLASSES) for column in p[k].T], axis=1) / np.maximum(of_class, 1)[:, None]
            p[k][new] = means[classes[new]]
    return AttentionModel(**p, classes=classes, base=(base / base.sum()).astype(np.float32), within=within)


def _descend(p: dict, classes: np.ndarray, batches: Iterable[tuple[np.ndarray, np.ndarray, float]]) -> None:
    """Change the weights ``p`` by Adam's steps, each for windows of ids from the given places on, at a given rate."""
    moment, scale = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    age = np.arange(WINDOW)[:, None] - np.arange(WINDOW)[None, :]
    for ids, begin, rate in batches:
        seen = ids[begin[:, None] + np.arange(WINDOW)]
        wanted = classes[ids[begin[:, None] + np.arange(WINDOW) + 1]]
        touched, g = _gradients(p, seen, wanted, age)
        for k, v in g.items():
            rows = touched if k in TABLES else slice(None)
            moment[k][rows] = m = 0.9 * moment[k][rows] + 0.1 * v
            scale[k][rows] = s = 0.98 * scale[k][rows] + 0.02 * v**2
            p[k][rows] -= rate * m / (np.sqrt(s) + 1e-6)


def _rows(p: dict) -> np.ndarray:
    """All weights as one matrix: a row per id, then the shared weights."""
    shared = np.concatenate([p["distance"], p["out"].ravel()])
    return np.concatenate([np.concatenate([p[k] for k in TABLES], axis=1), np.pad(shared, (0, -len(shared) % (3 * WIDTH))).reshape(-1, 3 * WIDTH)])


def train_further(weights: dict, classes: np.ndarray, parts: Iterable[np.ndarray], rate: float = 0.002, seed: int = 7) -> np.ndarray:
    """Go on training with ids that come in ``parts``; each is predicted once.

    Returns a row per id and some for the shared weights: the new weights times how often
    they were used, and that number. Sums of such rows from several tasks give mean weights.
    """
    p, rng = {k: v.copy() for k, v in weights.items()}, np.random.default_rng(seed)
    used = np.zeros(len(classes))

    def batches():
        left = np.zeros(1, np.int64)
        for part in chain(parts, [None]):
            if part is None:
                if len(left) < 2:
                    return
                ids = np.concatenate([np.zeros(max(0, WINDOW + 1 - len(left)), np.int64), left])
            else:
                ids = np.concatenate([left, part])
            begins = np.arange(0, len(ids) - WINDOW, WINDOW)
            left = ids[len(begins) * WINDOW:]
            used[:] += np.bincount(ids[: len(begins) * WINDOW], minlength=len(used))
            rng.shuffle(begins)
            for at in range(0, len(begins), BATCH):
                yield ids, begins[at: at + BATCH], rate
    _descend(p, classes, batches())
    rows = _rows(p)
    times = np.concatenate([used, np.full(len(rows) - len(used), used.sum())])[:, None]
    return np.concatenate([rows * times, times], axis=1)


def mean_weights(weights: dict, sums: np.ndarray) -> dict:
    """Weights from added rows of :func:`train_further`; those never used stay."""
    rows = np.where(sums[:, -1:] > 0, sums[:, :-1] / np.maximum(sums[:, -1:], 1), _rows(weights)).astype(np.float32)
    size = len(weights["query"])
    shared = rows[size:].ravel()
    out = {k: np.ascontiguousarray(rows[:size, i * WIDTH: (i + 1) * WIDTH]) for i, k in enumerate(TABLES)}
    return out | {"distance": shared[:WINDOW], "out": shared[WINDOW: WINDOW + weights["out"].size].reshape(weights["out"].shape)}


def _gradients(p: dict, seen: np.ndarray, wanted: np.ndarray, age: np.ndarray) -> tuple[np.ndarray, dict]:
    """Gradient of the mean log-loss of the next id's class.

    Returns the distinct ids in ``seen`` and, for the tables, only their rows. A few windows are
    taken at a time, so that what is computed for them stays in the processor's cache.
    """
    far = np.where(age >= 0, np.exp(p["distance"])[np.clip(age, 0, None)], 0).astype(np.float32)
    back = np.ascontiguousarray(p["out"][:-1].T) / np.float32(wanted.size)
    rows, out, by_age = np.empty((*seen.shape, 3 * WIDTH), np.float32), np.zeros_like(p["out"]), np.zeros_like(far)
    for at in range(0, len(seen), AT_ONCE):
        ids, part = seen[at: at + AT_ONCE], rows[at: at + AT_ONCE]
        q, k, v = (p[name].take(ids, axis=0) for name in TABLES)
        weight = q @ k.transpose(0, 2, 1)
        np.exp(np.minimum(weight, 60, out=weight), out=weight)
        weight *= far
        weight /= (weight @ np.ones(WINDOW, np.float32))[..., None] + np.float32(1e-30)
        found = weight @ v
        inputs = np.concatenate([found, v, np.ones((*ids.shape, 1), np.float32)], axis=2).reshape(-1, 2 * WIDTH + 1)
        chance = inputs @ p["out"]
        np.exp(np.minimum(chance, 80, out=chance), out=chance)
        chance /= (chance @ np.ones(CLASSES, np.float32))[:, None]
        chance[np.arange(len(chance)), wanted[at: at + AT_ONCE].ravel()] -= 1
        out += inputs.T @ chance
        by_input = (chance @ back).reshape(*ids.shape, -1)
        by_found = np.ascontiguousarray(by_input[..., :WIDTH])
        by_score = by_found @ v.transpose(0, 2, 1)
        by_score -= (by_found * found).sum(2, keepdims=True)
        by_score *= weight
        by_age += by_score.sum(0)
        part[..., :WIDTH], part[..., WIDTH: 2 * WIDTH] = by_score @ k, by_score.transpose(0, 2, 1) @ q
        part[..., 2 * WIDTH:] = weight.transpose(0, 2, 1) @ by_found + by_input[..., WIDTH:]
    touched, own = np.unique(seen, return_inverse=True)
    sums = np.stack([np.bincount(own.ravel(), column) for column in rows.reshape(-1, 3 * WIDTH).T], axis=1).astype(np.float32)
    shared = {"out": out / np.float32(wanted.size), "distance": np.bincount(np.clip(age, 0, None).ravel(), (by_age * (age >= 0)).ravel(), WINDOW).astype(np.float32)}
    return touched, shared | {name: sums[:, i * WIDTH: (i + 1) * WIDTH] for i, name in enumerate(TABLES)}

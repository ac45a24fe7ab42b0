"""Boosted trees and random forests for several classes, grown by a committee.

The training rows are dealt among a few members. Each member keeps its rows as one small matrix of bin
numbers and grows trees on them: gradients of all classes are added up by node, feature and bin, so one
tree serves every class, with a value for each in its leaves. After every ``BATCH`` rounds the members'
trees are averaged into one model, from which all of them go on. So a fit takes a few Spark jobs instead
of one for each level of each tree; between jobs there is no state but the model, and a lost executor
costs one batch. What the model says of each member's rows is kept beside them, so that a batch only
adds what the newest trees say.

A forest is grown the same way, but its trees don't build on each other, so it takes one job.

A tree is grown level by level. Its splits are then kept in order of gain until it has ``leaves``
leaves, which gives the tree that leaf-wise growth would have found."""

from __future__ import annotations

import heapq
import sys
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inplay.session import cut_lineage

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBERS = 4
# A member takes at most so many rows; larger tables are sampled evenly down to MEMBERS times this.
MEMBER_ROWS = 250_000
BATCH = 25
BINS = 32
# By how much the trees' say may be lowered, if they have learned their rows too well.
SCALES = np.array([0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])
# Packed sums hold gradients above this and curvatures below.
HALF = 2.0 ** 27
HELD_SHARE = 10  # one training row in so many is held out to choose the scale
TREE_SCHEMA = ("member long, tree long, feature long, threshold double, child long, gain double, "
               "value array<double>")
PACKED_SCHEMA = "x binary, y binary, score binary"
NODE_COLUMNS = ["member", "tree", "feature", "threshold", "child", "gain", "value"]
NODE_FIELDS = pa.schema(list(zip(NODE_COLUMNS, (
    pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64(), pa.list_(pa.float64())))))
WORK_FIELDS = pa.schema([*NODE_FIELDS, *((name, pa.binary()) for name in ("x", "y", "score"))])


@dataclass(frozen=True)
class TreeParams:
    """Settings of a fit. ``leaves`` bounds the size of a model as well as of a tree.

    A ``forest`` has ``rounds`` trees on rows drawn with replacement (unless ``bootstrap`` is off) and
    chooses each split from ``node_columns`` columns; with ``balanced`` all classes weigh the same."""
    rounds: int = 200
    depth: int = 8
    rate: float = 0.1
    leaves: int = 256
    row_share: float = 1.0
    column_share: float = 1.0
    min_rows: int = 1       # in a leaf
    min_split: int = 2      # rows of a node that is split
    min_gain: float = 0.0   # of a split
    l1: float = 0.0
    l2: float = 1.0
    seed: int = 42
    forest: bool = False
    bootstrap: bool = True
    balanced: bool = False
    node_columns: int | None = None


@dataclass
class Trees:
    """All trees of a model in one list of nodes. The children of node i are ``child[i]``, for values up
    to the threshold, and the node after it; a leaf is its own child."""
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depths: np.ndarray

    @staticmethod
    def of(nodes: pd.DataFrame, n_classes: int) -> "Trees":
        """From node rows in order, whose ``child`` counts from the root of their tree."""
        if nodes.empty:
            return Trees(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64), np.zeros((0, n_classes)),
                         np.zeros(0, np.int64), np.zeros(0, np.int64))
        key = nodes[["member", "tree"]].to_numpy()
        roots = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)])
        first = np.repeat(roots, np.diff(np.r_[roots, len(nodes)]))
        child, here = nodes["child"].to_numpy() + first, np.arange(len(nodes))
        depths, reached = np.zeros(len(roots), np.int64), roots
        while (inner := reached[child[reached] != reached]).size:
            depths[np.searchsorted(roots, inner, side="right") - 1] += 1
            reached = np.concatenate([child[inner], child[inner] + 1])
        return Trees(nodes["feature"].to_numpy(np.int64), np.where(child == here, np.inf, nodes["threshold"]), child,
                     np.stack(nodes["value"].to_numpy()), roots, depths)

    @cached_property
    def cuts(self) -> tuple[list[np.ndarray], np.ndarray]:
        """The thresholds of each feature in order, and the place of each node's own among them."""
        inner = self.child != np.arange(len(self.child))
        nodes = [np.flatnonzero(inner & (self.feature == f)) for f in range(self.feature.max(initial=-1) + 1)]
        known = [np.unique(self.threshold[some]) for some in nodes]
        most = max(map(len, known), default=0)
        cut = np.full(len(self.child), most, np.min_scalar_type(most))
        for some, values in zip(nodes, known):
            cut[some] = np.searchsorted(values, self.threshold[some])
        return known, cut

    def ranks(self, x: np.ndarray) -> np.ndarray:
        """How many of its feature's thresholds each value exceeds, feature by feature. The trees see no more of it."""
        known, cut = self.cuts
        out = np.zeros((x.shape[1], len(x)), cut.dtype)
        for f, values in enumerate(known):
            out[f] = np.where(np.isnan(x[:, f]), 0, np.searchsorted(values, x[:, f]))
        return out

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The sum of the trees' values for each row of ``x``."""
        if x.dtype == np.uint8:  # as good as ranks
            return self.rank_scores(x.T, np.minimum(self.threshold, 255).astype(np.uint8))
        return self.rank_scores(self.ranks(x), self.cuts[1])

    def rank_scores(self, ranks: np.ndarray, cut: np.ndarray) -> np.ndarray:
        """The same from ranks, which go right at a node where they exceed its ``cut``."""
        n = ranks.shape[1]
        total, flat, first = np.zeros((n, self.value.shape[1])), np.ascontiguousarray(ranks).ravel(), self.feature * n
        trees = [(self.feature[a], first[a:b], cut[a:b], self.child[a:b] - a, self.value[a:b], depth)
                 for a, b, depth in zip(self.roots, np.append(self.roots[1:], len(self.child)), self.depths)]
        for low in range(0, n, 8192):  # few enough rows to stay in the processor's cache
            rows = np.arange(low, min(low + 8192, n))
            place, own, limit = np.empty_like(rows), np.empty(len(rows), flat.dtype), np.empty(len(rows), cut.dtype)
            for feature, column, cuts, child, value, depth in trees:
                at = np.zeros(len(rows), np.int64)
                if depth:
                    at += child[0] + (ranks[feature, low:low + 8192] > cuts[0])
                for _ in range(depth - 1):
                    # Every index is in range; clipping only saves the check.
                    column.take(at, out=place, mode="clip")
                    place += rows
                    flat.take(place, out=own, mode="clip")
                    cuts.take(at, out=limit, mode="clip")
                    child.take(at, out=place, mode="clip")
                    np.add(place, own > limit, out=at)
                total[low:low + 8192] += value.take(at, axis=0, mode="clip")
        return total


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _shrunk(g: np.ndarray, l1: float) -> np.ndarray:
    return np.sign(g) * np.maximum(np.abs(g) - l1, 0.0) if l1 else g


def _worth(g: np.ndarray, h: np.ndarray, p: TreeParams) -> np.ndarray:
    """How much the loss falls if rows with these gradients share a leaf, over all classes."""
    return (_shrunk(g, p.l1) ** 2 / (h + p.l2 + 1e-9)).sum(axis=0)


@dataclass(frozen=True)
class Layout:
    """How rows are binned. The bins of all columns are numbered in one sequence, in which column j begins
    at ``starts[j]``. A numeric slot is a column; the slots of a category, of which a row has one at most,
    are a column together, whose first bin is for rows without any.

    Cutting behind a bin sends greater bins right; a ``single`` bin goes right alone. Either is the same
    as comparing the bin's ``slot`` with its ``threshold``."""
    starts: np.ndarray
    column: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    single: np.ndarray
    columns: list[list[int]]

    @staticmethod
    def of(sample: np.ndarray, groups: list) -> "Layout":
        """For a sample of rows, whose slots belong together where their ``groups`` are equal."""
        columns = [[i for i, g in enumerate(groups) if g == name] for name in dict.fromkeys(groups)]
        column, slot, threshold, single = [], [], [], []
        for j, slots in enumerate(columns):
            if len(slots) > 1:
                bins = [(i, 0.5, True) for i in slots[:1] + slots]
            else:
                values = sample[:, slots[0]]
                edges = np.unique(np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], method="lower"))
                bins = [(slots[0], e, False) for e in (*edges, np.inf)]
            column += [j] * len(bins)
            slot += [b[0] for b in bins]
            threshold += [b[1] for b in bins]
            single += [b[2] for b in bins]
        starts = np.searchsorted(column, np.arange(len(columns) + 1))
        return Layout(starts, np.array(column), np.array(slot), np.array(threshold), np.array(single), columns)

    def bins(self, x: np.ndarray) -> np.ndarray:
        out = np.empty((len(x), len(self.columns)), np.int32, order="F")
        for j, slots in enumerate(self.columns):
            if len(slots) > 1:
                out[:, j] = (x[:, slots] > 0.5) @ np.arange(1, len(slots) + 1)
            else:
                edges = self.threshold[self.starts[j]:self.starts[j + 1] - 1]
                out[:, j] = np.searchsorted(edges, x[:, slots[0]])
        return out + self.starts[:-1].astype(np.int32)

    def ranked(self) -> "Layout":
        """The layout of rows from :meth:`ranks`."""
        rank = np.arange(len(self.threshold)) - self.starts[self.column]
        return replace(self, threshold=np.where(self.single, 0.5, rank))

    def ranks(self, x: np.ndarray) -> np.ndarray:
        """Rows in a byte a slot: a number's bin, counted in its column, and whether a category is there."""
        out = (x > 0.5).astype(np.uint8)
        bins = self.bins(x)
        for j, slots in enumerate(self.columns):
            if len(slots) == 1:
                out[:, slots[0]] = bins[:, j] - self.starts[j]
        return out

    def in_values(self, nodes: pd.DataFrame) -> pd.DataFrame:
        """Nodes of trees grown on ranks, with thresholds for the values themselves."""
        first = np.zeros(self.slot.max() + 1, np.int64)
        numeric = ~self.single[self.starts[:-1]]
        first[self.slot[self.starts[:-1]][numeric]] = self.starts[:-1][numeric]
        inner = (nodes["gain"] > 0) & ~np.isin(nodes["feature"], self.slot[self.single])
        there = first[nodes["feature"]] + nodes["threshold"].to_numpy(np.int64)
        return nodes.assign(threshold=np.where(inner, self.threshold[there], nodes["threshold"]))


def pack(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each class's gradients and curvatures as one row of whole numbers, and the units of both.

    A gradient counts ``HALF`` times its units and a curvature its own. Whole numbers below 2^53 add up
    exactly, so one sum over any rows holds both sums, in half the time."""
    units = [np.exp2(np.ceil(np.log2(np.maximum(np.abs(w).sum(axis=1, keepdims=True), 1e-200) / most)))
             for w, most in ((g, HALF / 4), (h, HALF / 2))]
    return np.rint(g / units[0]) * HALF + np.rint(h / units[1]), *units


def unpack(sums: np.ndarray, g_unit: np.ndarray, h_unit: np.ndarray) -> np.ndarray:
    """Numbers of rows and packed sums as numbers of rows, sums of gradients and sums of curvatures."""
    upper = np.floor(sums[1:] / HALF)
    return np.concatenate([sums[:1], upper * g_unit[:, None], (sums[1:] - upper * HALF) * h_unit[:, None]])


def _column_sums(bins: np.ndarray, node: np.ndarray, n_nodes: int, weights: np.ndarray, layout: Layout,
                 columns: np.ndarray, own: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """For each of the ``columns``, by node and bin: the number of rows, and the sums of the ``weights``.

    With ``own``, each row's class, the numbers of rows of each class instead."""
    bins, weights = np.ascontiguousarray(bins.T), np.ascontiguousarray(weights)
    place = node if own is None else own * n_nodes + node
    for j in columns:
        first, width = layout.starts[j], layout.starts[j + 1] - layout.starts[j]
        key = place * width + (bins[j] - first)
        if own is None:
            yield np.stack([np.bincount(key, w, n_nodes * width) for w in (None, *weights)]).reshape(-1, n_nodes, width)
        else:
            yield np.bincount(key, minlength=len(weights) * n_nodes * width).reshape(-1, n_nodes, width)


def _choose(sums: Iterable[np.ndarray], n_nodes: int, n_classes: int, layout: Layout, columns: np.ndarray, p: TreeParams,
            rng: np.random.Generator, class_weight: np.ndarray | None = None, units: Sequence[np.ndarray] = ()
            ) -> tuple[np.ndarray, np.ndarray]:
    """The gain of the best split of each node and its bin, from the sums of each of the ``columns``, which
    are packed if they have ``units``."""
    won, best = np.full(n_nodes, -np.inf), np.zeros(n_nodes, np.int64)
    turn = rng.random((n_nodes, len(layout.starts) - 1)).argsort(axis=1).argsort(axis=1) if p.node_columns else None
    for j, part in zip(columns, sums):
        nodes = np.arange(n_nodes) if turn is None else np.flatnonzero(turn[:, j] < p.node_columns)
        if turn is not None:
            part = part[:, nodes]
        if class_weight is not None:
            g = part * -class_weight[:, None, None]
            part = np.concatenate([part.sum(axis=0)[None], g, -g.sum(axis=0)[None]])
        total, single = part.sum(axis=2, keepdims=True), layout.single[layout.starts[j]]
        inside = part if single else np.cumsum(part, axis=2)
        if units:
            total, inside = unpack(total, *units), unpack(inside, *units)
        outside = total - inside
        gain = sum(_worth(side[1:1 + n_classes], side[1 + n_classes:], p) * sign
                   for side, sign in ((inside, 1), (outside, 1), (total, -1)))
        gain[(np.minimum(inside[0], outside[0]) < p.min_rows) | (total[0] < p.min_split)] = -np.inf
        if single:
            gain[:, 0] = -np.inf
        if single and units:  # of the last two categories in a node, which split it alike, take the rarer one
            at = np.where(gain == gain.max(axis=1, keepdims=True), inside[0], np.inf).argmin(axis=1)
        else:
            at = gain.argmax(axis=1)
        gain = gain[np.arange(len(nodes)), at]
        better = gain > won[nodes]
        won[nodes[better]], best[nodes[better]] = gain[better], layout.starts[j] + at[better]
    return won, best


def best_splits(bins: np.ndarray, node: np.ndarray, n_nodes: int, g: np.ndarray, h: np.ndarray, layout: Layout,
                allowed: np.ndarray, p: TreeParams, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The gain of the best split of each node, and the number of the bin that it cuts behind or singles out.

    ``g`` and ``h`` hold gradients and curvatures, one row for each class or one for all; ``allowed`` are
    the columns to choose from."""
    columns = np.flatnonzero(allowed)
    sums = _column_sums(bins, node, n_nodes, np.concatenate([g, h]), layout, columns)
    return _choose(sums, n_nodes, len(g), layout, columns, p, rng)


def _rows_of(bins: np.ndarray, rows: np.ndarray, *weights: np.ndarray) -> list[np.ndarray]:
    """The bins and weights of some rows, with each column and each class in one piece."""
    return [bins.T.take(rows, axis=1, mode="clip").T, *(w.take(rows, axis=1, mode="clip") for w in weights)]


def grow_tree(bins: np.ndarray, g: np.ndarray, h: np.ndarray, layout: Layout, p: TreeParams,
              rng: np.random.Generator) -> dict[str, np.ndarray]:
    """One tree on the rows' bins: ``feature``, ``threshold``, ``child``, ``gain`` and ``value``."""
    n, n_columns = bins.shape
    rows = np.arange(n)
    if p.forest and p.bootstrap:
        rows = np.sort(rng.integers(0, n, n))
    elif p.row_share < 1:
        rows = np.sort(rng.permutation(n)[:max(1, round(n * p.row_share))])
    allowed = rng.permutation(n_columns) < max(1, round(n_columns * p.column_share))
    bins, g, h = _rows_of(bins, rows, g, h)

    # In a forest a row's class says everything, so rows are counted by class.
    own, class_weight = (g.argmin(axis=0), -g.min(axis=1)) if p.forest else (None, None)
    packed, *units = pack(g, h) if own is None else (g,)
    columns = np.flatnonzero(allowed)

    at, level, size = np.zeros(len(rows), np.int64), np.zeros(1, np.int64), 1
    order, counts = np.arange(len(rows)), np.full(1, len(rows))  # the rows of the level, node by node
    flat = bins.T.reshape(-1)
    cut, child, gain = [np.zeros(1, np.int64)], [np.full(1, -1)], [np.zeros(1)]
    # The least gain of the splits above each node of the level, and of each split so far and those above it.
    above, found = np.full(1, np.inf), np.zeros(0)
    known, place = None, None  # the sums of the last level, and where those of each node that was split are
    for _ in range(p.depth):
        # Below a split that comes after as many better ones as the leaves allow, none would be kept.
        bar = np.sort(found)[1 - p.leaves] if len(found) >= p.leaves - 1 > 0 else -np.inf
        nodes = np.flatnonzero((counts >= max(2 * p.min_rows, p.min_split)) & (above >= bar))
        if known is not None:  # add up the smaller node of each pair; the other has the rest of their parent
            pairs = np.unique(nodes // 2)
            nodes = 2 * pairs + (counts[2 * pairs + 1] < counts[2 * pairs])
        if not len(nodes):
            break
        trying = order[np.repeat(np.isin(np.arange(len(level)), nodes), counts)]
        turns = np.repeat(np.arange(len(nodes)), counts[nodes])
        some_bins, *some = _rows_of(bins, trying, *([packed] if own is None else []))
        sums = _column_sums(some_bins, turns, len(nodes), *(some or [g]), layout, columns,
                            None if own is None else own[trying])
        if known is not None:
            sums = [np.concatenate([few, whole[:, place[pairs]] - few], axis=1) for few, whole in zip(sums, known)]
            nodes = np.concatenate([nodes, nodes ^ 1])
        elif own is None:
            sums = list(sums)
        won, best = np.full(len(level), -np.inf), np.zeros(len(level), np.int64)
        won[nodes], best[nodes] = _choose(sums, len(nodes), len(g), layout, columns, p, rng, class_weight, units)
        split = won > max(p.min_gain, 1e-9)
        if not split.any():
            break
        below = np.where(split, size + 2 * (np.cumsum(split) - 1), -1)
        cut[-1], child[-1], gain[-1] = best, below, np.where(split, won, 0.0)
        moves = np.repeat(split, counts)
        at[order[~moves]] = np.repeat(level[~split], counts[~split])
        moved, chosen, sizes = order[moves], best[split], counts[split]
        mine = flat.take(moved + np.repeat(layout.column[chosen] * len(rows), sizes))
        behind = np.repeat(chosen, sizes)
        side = np.where(np.repeat(layout.single[chosen], sizes), mine == behind, mine > behind)
        side = (np.repeat(2 * np.arange(len(chosen)), sizes) + side).astype(np.min_scalar_type(2 * len(chosen)))
        order, counts = moved[np.argsort(side, kind="stable")], np.bincount(side, minlength=2 * len(chosen))
        above = np.minimum(above, won)[split]
        found, above = np.concatenate([found, above]), np.repeat(above, 2)
        if own is None:
            turn = np.zeros(len(level), np.int64)
            turn[nodes] = np.arange(len(nodes))
            known, place = sums, turn[split]
        level = np.arange(size, size + 2 * split.sum())
        size += len(level)
        for lists, blank in ((cut, 0), (child, -1), (gain, 0.0)):
            lists.append(np.full(len(level), blank))
    at[order] = np.repeat(level, counts)
    cut, child, gain = map(np.concatenate, (cut, child, gain))

    # Sums of all rows below each node, from the leaves upwards.
    sums = np.stack([np.bincount(at, w, size) for w in (*g, *h)])
    for i in np.flatnonzero(child >= 0)[::-1]:
        sums[:, i] = sums[:, child[i]] + sums[:, child[i] + 1]
    value = -p.rate * _shrunk(sums[:len(g)], p.l1) / (sums[len(g):] + p.l2 + 1e-9)

    # Keep the splits of the greatest gain, parents before children, while leaves are left.
    kept, place = [0], {0: 0}
    new_child = [0]
    waiting = [(-gain[0], 0)] if child[0] >= 0 else []
    while waiting and len(kept) < 2 * p.leaves - 1:
        _, i = heapq.heappop(waiting)
        new_child[place[i]] = len(kept)
        for c in (child[i], child[i] + 1):
            place[c] = len(kept)
            new_child.append(len(kept))
            kept.append(c)
            if child[c] >= 0:
                heapq.heappush(waiting, (-gain[c], c))
    kept, new_child = np.array(kept), np.array(new_child)
    inner = new_child != np.arange(len(kept))
    return {"feature": np.where(inner, layout.slot[cut[kept]], 0),
            "threshold": np.where(inner, layout.threshold[cut[kept]], 0.0), "child": new_child,
            "gain": np.where(inner, gain[kept], 0.0), "value": value[:, kept].T}


def _packer(layout: Layout):
    """For ``mapInArrow``: all rows of a partition as one, with the features' ranks in ``x`` and the labels
    in ``y``, -1 - label if held out."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, labels = [], []
        for batch in batches:
            values = batch.column("x")
            features.append(layout.ranks(np.asarray(values.flatten(), np.float64).reshape(len(values), -1)))
            labels.append(np.asarray(batch.column("y"), np.int16))
        if features:
            yield pa.RecordBatch.from_pydict({"x": [np.concatenate(features).tobytes()],
                                              "y": [np.concatenate(labels).tobytes()], "score": [b""]})
    return pack


class Committee:
    """The training rows of a table, dealt among the members, ready for any number of fits.

    ``features`` is the vector column and ``label`` the class number from 0. Slots of one category have
    the same entry in ``groups``. Rows where ``held_out`` is
    true teach nothing; they show how well a model does on rows that it hasn't seen, and by how much its
    trees overdo it. Without the argument one row in ``HELD_SHARE`` is held out, copies together."""

    def __init__(self, rows: DataFrame, n_classes: int, groups: list, held_out: Column | None = None,
                 members: int = MEMBERS, member_rows: int = MEMBER_ROWS, seed: int = 42):
        if held_out is None:
            held_out = F.pmod(F.xxhash64(vector_to_array("features")), F.lit(HELD_SHARE)) == 0
        label = F.col("label").cast("int")
        dealt = cut_lineage(rows.select(vector_to_array("features").alias("x"),
                                        F.when(held_out, -1 - label).otherwise(label).cast("short").alias("y")))
        self.counts = np.zeros(n_classes)
        n = 0
        for y, count in dealt.groupBy("y").count().collect():
            n += count
            self.counts[max(y, -1 - y)] += count
        if n > members * member_rows:
            dealt = dealt.sample(members * member_rows / n, seed)
        self.members = members
        sample = dealt.sample(min(1.0, 50_000 / max(n, 1)), seed).select("x").toPandas()["x"]
        self.layout = Layout.of(np.stack(sample.to_numpy()) if len(sample) else np.zeros((1, len(groups))), groups)
        self.packed = cut_lineage(dealt.repartition(members).mapInArrow(_packer(self.layout), PACKED_SCHEMA))

    def start(self, p: TreeParams) -> pd.DataFrame:
        """The model before the first tree: each class's share of the rows, as a single leaf."""
        prior = np.zeros(len(self.counts)) if p.forest else np.log((self.counts + 1) / (self.counts + 1).sum())
        return pd.DataFrame([(-1, -1, 0, 0.0, 0, 0.0, prior)], columns=NODE_COLUMNS)

    def go_on(self, packed: DataFrame, prior: np.ndarray, latest: pd.DataFrame, p: TreeParams, done: int,
              rounds: int) -> tuple[DataFrame, pd.DataFrame, pd.DataFrame]:
        """The next ``rounds`` after the ``done`` ones, of which ``latest`` are the trees not yet counted in the
        scores of the ``packed`` rows.

        Returns the rows with those counted, the new trees, and how the model without them does on the
        held-out rows: for each scale of its trees the ``loss`` (mean, logarithmic) and the ``accuracy``."""
        layout, weights = self.layout.ranked(), np.ones(len(self.counts))
        cores = packed.sparkSession.sparkContext.defaultParallelism
        parts = max(1, min(-(-cores // self.members), rounds)) if p.forest else 1
        packed = packed.withColumn("part", F.lit(0))
        if parts > 1:  # a forest's trees don't need each other, so several tasks grow those of a member
            packed = (packed.withColumn("place", F.monotonically_increasing_id())
                      .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
                      .repartitionByRange(self.members * parts, "place", "part"))
        if p.balanced:
            weights = self.counts.sum() / (np.count_nonzero(self.counts) * np.maximum(self.counts, 1))
        trees = Trees.of(latest, len(self.counts))

        def grow(x: np.ndarray, y: np.ndarray, score: np.ndarray, member: int, turns: range) -> Iterator[pd.DataFrame]:
            bins = layout.bins(x)
            truth = np.eye(len(weights))[y] * weights[y, None]
            for turn in turns:
                if p.forest:
                    g, h = -truth, truth.sum(axis=1, keepdims=True)
                else:
                    chance = softmax(score)
                    g, h = chance - truth, chance * (1 - chance)
                tree = grow_tree(bins, g.T, h.T, layout, p, np.random.default_rng([p.seed, member, turn]))
                grown = pd.DataFrame({**tree, "value": list(tree["value"]), "member": member, "tree": turn})
                if not p.forest:
                    score += Trees.of(grown, len(weights)).scores(x)
                yield grown[NODE_COLUMNS]

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in batch.to_pylist():
                    y = np.frombuffer(rows["y"], np.int16).astype(np.int64)
                    x = np.asfortranarray(np.frombuffer(rows["x"], np.uint8).reshape(len(y), -1))
                    score, unseen, leads, out = np.zeros((len(y), len(weights))), y < 0, rows["part"] == 0, []
                    if leads:
                        score = trees.scores(x)
                        if rows["score"]:
                            score += np.frombuffer(rows["score"]).reshape(score.shape)
                        truth = -1 - y[unseen]
                        scaled = [probabilities_of(prior, scale * score[unseen], p.forest) for scale in SCALES]
                        losses = [-np.log(c[np.arange(len(truth)), truth] + 1e-15).sum() for c in scaled]
                        right = [float((c.argmax(axis=1) == truth).sum()) for c in scaled]
                        out = [pd.DataFrame([(-1, len(truth), 0, 0.0, 0, 0.0, [*losses, *right])], columns=NODE_COLUMNS)]
                    turns = range(done + rows["part"] * rounds // parts, done + (rows["part"] + 1) * rounds // parts)
                    if turns and not unseen.all():
                        seen = np.asfortranarray(x[~unseen])
                        out += grow(seen, y[~unseen], prior + score[~unseen], zlib.crc32(rows["y"]), turns)
                    if out:
                        out = pd.concat(out)
                        kept = (rows["x"], rows["y"], score.tobytes()) if leads else (None, None, None)
                        rest = [None] * (len(out) - 1)
                        yield pa.RecordBatch.from_pandas(
                            out.assign(**{name: [value, *rest] for name, value in zip(("x", "y", "score"), kept)}),
                            WORK_FIELDS, preserve_index=False)

        worked = packed.mapInArrow(work, f"{TREE_SCHEMA}, {PACKED_SCHEMA}").persist()
        found = worked.select(*NODE_COLUMNS).toPandas()
        known, grown = found[found.member < 0], found[found.member >= 0]
        held = max(known["tree"].sum(), 1)
        sums = np.sum(np.stack(known["value"].to_numpy()), axis=0) / held if len(known) else np.zeros(2 * len(SCALES))
        voices = max(grown["member"].nunique(), 1)
        grown = grown.assign(value=[np.asarray(v) / voices for v in grown["value"]])
        report = pd.DataFrame({"scale": SCALES, "loss": sums[:len(SCALES)], "accuracy": sums[len(SCALES):]})
        return worked, grown, report

    def fit(self, p: TreeParams, patience: float | None = None, batch: int = BATCH) -> tuple[pd.DataFrame, float]:
        """The nodes of a model, the first being the leaf that it starts from, and the share of the
        held-out rows that it gets right. The trees' say is scaled to where the held-out loss is least.

        With ``patience`` the fit ends as soon as a batch of rounds lowers that loss by less."""
        total = -(-p.rounds // self.members) if p.forest else p.rounds
        nodes, best = self.start(p), None
        prior, latest, kept = nodes["value"].iloc[0], nodes.iloc[:0], None
        if p.forest and patience is None:
            batch = total
        for done in range(0, total + batch, batch):
            packed = self.packed if kept is None else kept.where("x IS NOT NULL").select("x", "y", "score")
            worked, latest, report = self.go_on(packed, prior, latest, p, min(done, total), min(batch, max(total - done, 0)))
            if kept is not None:
                kept.unpersist()
            kept = worked
            if best is not None and patience is not None and report["loss"].min() > best[1]["loss"].min() - patience:
                break
            best = (nodes, report)
            if done >= total:
                break
            nodes = pd.concat([nodes, latest], ignore_index=True)
        kept.unpersist()
        nodes, report = best
        chosen = report.loc[report["loss"].idxmin()]
        scale = 1.0 if p.forest else chosen["scale"]
        values = [v if t < 0 else v * scale for v, t in zip(nodes["value"], nodes["tree"])]
        return self.layout.in_values(nodes.assign(value=values)), float(chosen["accuracy"])


def probabilities_of(prior: np.ndarray, score: np.ndarray, forest: bool) -> np.ndarray:
    """Probabilities of the classes: shares of a forest's votes, or by the odds that boosted trees add up."""
    if not forest:
        return softmax(prior + score)
    votes = score.sum(axis=1, keepdims=True)
    return np.where(votes > 0, score / np.where(votes > 0, votes, 1), 1 / score.shape[1])


def chances(nodes: pd.DataFrame, forest: bool):
    """A column function from a feature vector to the probability of each class."""
    prior, trees = np.asarray(nodes["value"].iloc[0]), Trees.of(nodes.iloc[1:], len(nodes["value"].iloc[0]))

    @F.pandas_udf("array<double>")
    def probabilities(features: pd.Series) -> pd.Series:
        if features.empty:
            return pd.Series([], dtype=object)
        return pd.Series(list(probabilities_of(prior, trees.scores(np.stack(features.to_numpy())), forest)))

    return lambda features: probabilities(vector_to_array(features))

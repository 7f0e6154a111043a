"""Gradient boosting that needs few passes over the data and is deterministic under any partitioning.

MLlib needs one pass per level of every tree of every model, and computes its split points from a
sample that depends on the partitioning. In this implementation:

- Trees are grown in batches, and a new batch starts in every pass. Each pass therefore adds a level
  to every growing batch and completes the oldest, always using the current residuals. Three hundred
  trees of depth 8 take about 25 passes instead of 2,400.
- Any number of models share one stored table and every pass. Each result is identical to fitting
  that model alone, so excluded rows cannot leak into it, not even through a split point.
- Predictions are cached with each row, so a pass evaluates only the new trees.
- Similar rows are stored together, so a tree can skip most of the rows in its largest node.
- Split points come from exact counts on a fixed grid, and all sums use wide integer accumulation,
  so row order, row count and task count cannot introduce numerical error into a split or a leaf.

Tasks return only histograms, whose size depends on the configuration rather than on the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.functions.arrow import register_pickle_by_value
from shelfcast.models.binned import (
    TRAINS,
    UNUSED,
    VALIDATES,
    Block,
    ModelSpec,
    BlockLayout,
    regroup_blocks,
    build_binned_blocks,
    compute_split_points,
)
from shelfcast.models.cohorts import FINE_THRESHOLDS, TreeBatch, compute_leaf_values
from shelfcast.models.histograms import CoarseBins, GradientStats
from shelfcast.models.losses import (
    NUM_MEASURES,
    PRECISION,
    LearningCurve,
    LogisticLoss,
    SquaredLoss,
)
from shelfcast.models.passes import BlockStore
from shelfcast.models.tiles import TILE_ROWS
from shelfcast.models.trees import GRID_CELLS, Bins, TreeEnsemble, grid_cells
from shelfcast.terms import SEED

# Precomputing per-feature totals over all rows pays off once a pass evaluates each feature this many times.
TRIALS_FOR_TOTALS = 5

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. The ensemble is truncated at the best validation score unless ``keep_all`` is set.

    Each batch of ``cohort`` trees is fitted to the same residuals, so ``cohort * rate`` should stay
    below 1. Training stops early after ``patience`` trees without a better validation error, which for
    regression is RMSE, or MAE if ``absolute_error`` is set. Each level samples ``input_share`` of the
    features, and leaf values are shrunk towards their parent's with a weight of ``prior_rows`` rows.
    """

    trees: int
    rate: float
    depth: int
    cohort: int = 20
    patience: int | None = None
    absolute_error: bool = False
    input_share: float = 0.2
    prior_rows: float = 20
    keep_all: bool = False


def boost(
    rows: DataFrame,
    questions: Sequence[ModelSpec],
    settings: BoostingConfig,
    loss: type[SquaredLoss],
) -> list[tuple[TreeEnsemble, LearningCurve] | None]:
    """Fit each model spec and return its ensemble and full learning curve, or None if it has no training rows.

    Warm-start trees are always kept, and the learning curve begins after them.
    """
    blocks, layouts = build_binned_blocks(rows, questions)
    with BlockStore(blocks) as store:
        fits = _init_fits(
            store, layouts, settings, loss, [spec.start for spec in questions]
        )
        while active_fits := [fit for fit in fits.values() if not fit.has_ended]:
            _one_pass(store, active_fits)
    return [
        fits[model_idx].result() if model_idx in fits else None
        for model_idx in range(len(questions))
    ]


@dataclass(frozen=True)
class _PassPlan:
    """One model's work in one pass: evaluate its new trees and build histograms for its growing trees."""

    slots: BlockLayout
    inputs: np.ndarray
    bins: Bins
    # Whether the blocks store bin indices instead of grid cells.
    has_bins: bool
    loss: SquaredLoss
    new_trees: TreeEnsemble
    # This model's row in a block's cached outputs, or None if nothing is cached yet.
    stored_at: int | None
    growing: Sequence[TreeBatch]
    # Number of new trees applied before the next learning curve point. Warm-start trees get no intermediate points.
    first_judged: int

    @property
    def sizes(self) -> list[int]:
        return [
            2 * NUM_MEASURES * (len(self.new_trees) + 1),
            *(2 * int(np.prod(batch.shape)) for batch in self.growing),
        ]

    def sections(self, sums: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Unpack ``sums`` into (new trees, data split, metric) totals and the histograms of each tree batch."""
        metrics, *buffers = np.split(sums, np.cumsum(self.sizes[:-1]))
        histograms = [
            buffer.view(complex).reshape(batch.shape)
            for buffer, batch in zip(buffers, self.growing)
        ]
        return metrics.reshape(-1, 2, NUM_MEASURES), histograms

    def run(
        self,
        blocks: Sequence[Block],
        sums: np.ndarray,
        bins_cache: dict[int, CoarseBins],
    ) -> list[np.ndarray]:
        """Accumulate the blocks into ``sums`` and return each block's outputs. ``bins_cache`` is shared across models.

        The training rows of all blocks are processed together, so that each scan can cover more features.
        """
        (metrics, histograms), split_idx = self.sections(sums), self.slots.part
        trees = replace(self.new_trees, inputs=self.inputs[self.new_trees.inputs])
        if self.has_bins:
            trees = replace(
                trees, borders=self.bins.of_borders(trees.inputs, trees.borders)
            )
        outputs = [self._judge(block, trees, metrics) for block in blocks]
        training = [
            (block, preds)
            for block, preds in zip(blocks, outputs)
            if block.parts[split_idx] == TRAINS
        ]
        if training and self.growing:
            if split_idx not in bins_cache:
                bins_cache.clear()
                bins_cache[split_idx] = self._in_whole_tiles(
                    [block for block, _ in training]
                )
            padding = -sum(len(preds) for _, preds in training) % TILE_ROWS
            gradients = GradientStats(
                np.concatenate(
                    [self._slopes(block, preds) for block, preds in training]
                ),
                padding,
            )
            self._count(histograms, bins_cache[split_idx], gradients)
        return outputs

    def _in_whole_tiles(self, blocks: Sequence[Block]) -> CoarseBins:
        fine_bins = [
            block.cells if self.has_bins else self.bins.of(block.cells)
            for block in blocks
        ]
        padding = -sum(block_bins.shape[1] for block_bins in fine_bins) % TILE_ROWS
        return CoarseBins(
            np.hstack([*fine_bins, fine_bins[-1][:, -1:].repeat(padding, axis=1)])
        )

    def _count(
        self,
        histograms: Sequence[np.ndarray],
        bins: CoarseBins,
        gradients: GradientStats,
    ) -> None:
        use_tiles = sum(
            batch.tried.size for batch in self.growing
        ) >= TRIALS_FOR_TOTALS * len(self.inputs)
        totals = gradients.totals(bins, self.inputs.tolist()) if use_tiles else None
        for batch, batch_histograms in zip(self.growing, histograms):
            binned_batch = replace(
                batch,
                borders=self.bins.of_borders(self.inputs[batch.inputs], batch.borders),
            )
            if use_tiles:
                binned_batch.count_by_tiles(
                    batch_histograms, totals, bins, self.inputs, gradients
                )
            else:
                binned_batch.count(
                    batch_histograms, bins.fine, bins, self.inputs, gradients
                )

    def _labels_and_weights(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        return (
            block.labels[self.slots.label].astype(float),
            block.weights[self.slots.weight] / self.loss.weight_unit,
        )

    def _judge(
        self, block: Block, trees: TreeEnsemble, metrics: np.ndarray
    ) -> np.ndarray:
        """Accumulate the block's metrics at each new learning curve point and return its outputs after the last tree."""
        data_split = block.parts[self.slots.part]
        if data_split == UNUSED:
            return np.zeros(block.labels[self.slots.label].size)
        labels, weights = self._labels_and_weights(block)
        cached_outputs = (
            None if self.stored_at is None else block.outputs[self.stored_at]
        )
        for num_trees, flat_outputs in enumerate(
            trees.steps(block.cells, cached_outputs)
        ):
            if num_trees < self.first_judged:
                continue
            totals = metrics[num_trees, data_split]
            outputs = flat_outputs.reshape(labels.shape)
            totals[0] += self.loss.error(labels, weights, outputs)
            if self.loss.ranks and data_split == VALIDATES:
                totals[1:] += self.loss.gain(labels, outputs)
        return flat_outputs

    def _slopes(self, block: Block, outputs: np.ndarray) -> np.ndarray:
        labels, weights = self._labels_and_weights(block)
        return self.loss.slopes(labels, weights, outputs.reshape(labels.shape)).ravel()


class _TrainingState:
    """Driver-side training state of one model, carried between passes."""

    def __init__(
        self,
        settings: BoostingConfig,
        plan: _PassPlan,
        rows: np.ndarray,
        weights: np.ndarray,
        items: float,
    ):
        self._settings = settings
        self._random = np.random.default_rng(SEED)
        self._part_weights = np.where(weights > 0, weights * items, np.nan)
        self._prior = (
            settings.prior_rows * weights[TRAINS] / rows[TRAINS] * plan.loss.curvature
        )
        self._borders = plan.bins.borders[plan.inputs]
        self._trees = plan.new_trees
        self._started = 0
        self._inherited = len(self._trees)
        self._curve = LearningCurve(
            *map(int, rows), np.empty((0, 2)), np.empty(0) if plan.loss.ranks else None
        )
        self.errand = replace(plan, growing=self._next_level([]))
        self.has_ended = False

    def result(self) -> tuple[TreeEnsemble, LearningCurve]:
        num_kept = (
            len(self._curve.errors) - 1 if self._settings.keep_all else self._curve.best
        )
        return self._trees.first(self._inherited + num_kept), self._curve

    def advance(self, sums: np.ndarray, stored_at: int | None) -> None:
        """Update the state from the aggregated ``sums`` of a pass, and plan the next pass."""
        metrics, histograms = self.errand.sections(sums)
        self._record(metrics[1:] if len(self._curve.errors) else metrics[-1:])
        early_stop_at = self._curve.end_of_patience(self._settings.patience)
        if early_stop_at or not histograms:
            self._curve, self.has_ended = self._curve.first(early_stop_at), True
            return

        splits = [
            batch.split(hist, self._borders, self._prior)
            for batch, hist in zip(self.errand.growing, histograms)
        ]
        new_trees = self._trees.first(0)
        if splits[0][0].depth == self._settings.depth:
            finished, leaf_sums = splits.pop(0)
            values = (
                compute_leaf_values(leaf_sums, self._prior)
                * self._settings.rate
                * self.errand.loss.label_unit
            )
            new_trees = new_trees.extended(
                inputs=finished.inputs,
                borders=finished.borders,
                gains=finished.gains,
                values=values,
                covers=leaf_sums.imag,
            )
            self._trees = self._trees.extended(**new_trees.arrays())
        growing = self._next_level([batch for batch, _ in splits])
        self.errand = replace(
            self.errand,
            new_trees=new_trees,
            stored_at=stored_at,
            growing=growing,
            first_judged=1,
        )

    def _record(self, metrics: np.ndarray) -> None:
        errors = self.errand.loss.reported(metrics[:, :, 0] / self._part_weights)
        self._curve = self._curve._replace(
            errors=np.vstack([self._curve.errors, errors])
        )
        if self.errand.loss.ranks:
            _, gains, group_counts = metrics[:, VALIDATES].T
            ndcg = np.append(
                self._curve.ndcg,
                gains / np.where(group_counts > 0, group_counts, np.nan),
            )
            self._curve = self._curve._replace(ndcg=ndcg)

    def _next_level(self, growing: list[TreeBatch]) -> list[TreeBatch]:
        if batch_size := min(
            self._settings.cohort, self._settings.trees - self._started
        ):
            growing, self._started = [
                *growing,
                TreeBatch.of(batch_size),
            ], self._started + batch_size
        return [
            batch.with_trials(
                len(self._borders), self._settings.input_share, self._random
            )
            for batch in growing
        ]


def _one_pass(passes: BlockStore, fits: Sequence[_TrainingState]) -> None:
    plans = [fit.errand for fit in fits]
    *offsets, size = np.cumsum([sum(plan.sizes) for plan in plans]).tolist()

    def process_group(group, sums):
        blocks = list(map(Block.of, group))
        bins_cache = {}
        outputs = [
            plan.run(blocks, model_sums, bins_cache)
            for plan, model_sums in zip(plans, np.split(sums, offsets))
        ]
        return (
            block.with_outputs(np.array(block_outputs))
            for block, block_outputs in zip(blocks, zip(*outputs))
        )

    # Cache predictions only if they change and a later pass will need them.
    should_cache = any(len(plan.new_trees) and plan.growing for plan in plans)
    totals = passes.in_groups(process_group, size, rewrite=should_cache)
    for i, (fit, model_sums) in enumerate(zip(fits, np.split(totals, offsets))):
        fit.advance(model_sums, i if should_cache else fit.errand.stored_at)


def _init_fits(
    passes: BlockStore,
    layouts: Sequence[BlockLayout],
    settings: BoostingConfig,
    loss: type[SquaredLoss],
    warm_starts: Sequence[TreeEnsemble | None],
) -> dict[int, _TrainingState]:
    """Initialize the state of each model that has training rows.

    Runs one pass to collect statistics and another to regroup the blocks.
    """
    stats = _TrainingStats.take(passes, layouts)
    losses = {}
    for model_idx, layout in enumerate(layouts):
        if stats.rows[layout.part, TRAINS]:
            label_scale, weight_scale = map(
                _estimate_scale, stats.magnitudes[model_idx]
            )
            label_scale = 1.0 if loss is LogisticLoss else label_scale
            losses[model_idx] = loss(
                label_scale,
                weight_scale * PRECISION,
                1 if settings.absolute_error else 2,
            )
    if not losses:
        return {}

    split_indices = {layouts[model_idx].part for model_idx in losses}
    bins = {
        idx: Bins(compute_split_points(stats.cells[idx], FINE_THRESHOLDS))
        for idx in split_indices
    }
    # Warm-start trees, and models trained on different rows, need their own split points.
    has_bins = len(split_indices) == 1 and all(
        warm_start is None for warm_start in warm_starts
    )
    bins_by_array = list(
        map(
            Bins,
            np.split(bins[max(split_indices)].borders, np.cumsum(stats.widths)[:-1]),
        )
    )
    fits = {}
    weight_sums = _sum_weights_and_prepare_blocks(
        passes, layouts, losses, bins_by_array, has_bins
    )
    for (model_idx, model_loss), (*weights, label_sum) in zip(
        losses.items(), weight_sums
    ):
        layout = layouts[model_idx]
        mean = label_sum / weights[TRAINS] * model_loss.label_unit / stats.items
        trees = (
            TreeEnsemble.none(model_loss.start(float(mean)), settings.depth)
            if warm_starts[model_idx] is None
            else warm_starts[model_idx]
        )
        plan = _PassPlan(
            layout,
            stats.inputs_of(layout),
            bins[layout.part],
            has_bins,
            model_loss,
            trees,
            None,
            [],
            len(trees),
        )
        fits[model_idx] = _TrainingState(
            settings,
            plan,
            stats.rows[layout.part, :UNUSED],
            np.array(weights),
            stats.items,
        )
    return fits


@dataclass(frozen=True)
class _TrainingStats:
    """Counts for each data split column: rows per split, and training feature values per grid cell.

    ``magnitudes`` holds grid cell histograms of each model's absolute training labels and its weights.
    """

    widths: Sequence[int]
    items: int
    rows: np.ndarray
    cells: np.ndarray
    magnitudes: np.ndarray

    @classmethod
    def take(cls, passes: BlockStore, layouts: Sequence[BlockLayout]) -> _TrainingStats:
        sample, num_split_cols = (
            passes.first(),
            max(layout.part for layout in layouts) + 1,
        )
        if sample is None:
            return cls(
                [], 1, np.zeros((num_split_cols, UNUSED)), np.empty(0), np.empty(0)
            )
        sample = Block.of(sample)
        widths = [array.shape[-2] for array in sample.arrays]
        items = sample.labels[0, ..., 0].size
        shapes = (
            (num_split_cols, UNUSED + 1),
            (num_split_cols, sum(widths), GRID_CELLS),
            (len(layouts), 2, GRID_CELLS),
        )
        *offsets, size = np.cumsum([np.prod(shape) for shape in shapes]).tolist()

        def unpack(sums: np.ndarray) -> list[np.ndarray]:
            return [
                flat.reshape(shape)
                for flat, shape in zip(np.split(sums, offsets), shapes)
            ]

        def accumulate_counts(stored, sums):
            block, (row_counts, cell_counts, magnitudes) = Block.of(stored), unpack(
                sums
            )
            row_counts[np.arange(num_split_cols), block.parts] += block.labels.shape[-1]
            for split_idx in np.flatnonzero(block.parts == TRAINS):
                for counts, feature_cells in zip(cell_counts[split_idx], block.cells):
                    np.add.at(counts, feature_cells, 1.0)
            for layout, (label_counts, weight_counts) in zip(layouts, magnitudes):
                if block.parts[layout.part] == TRAINS:
                    np.add.at(
                        label_counts,
                        grid_cells(np.abs(block.labels[layout.label])).ravel(),
                        1.0,
                    )
                    np.add.at(
                        weight_counts, grid_cells(block.weights[layout.weight]), 1.0
                    )

        return cls(widths, items, *unpack(passes.add_up(accumulate_counts, size)))

    def inputs_of(self, layout: BlockLayout) -> np.ndarray:
        """Return the indices of a model's features among all features in a block."""
        indices = np.arange(sum(self.widths))
        return np.concatenate(
            [
                np.split(indices, np.cumsum(self.widths))[i][feature_slice]
                for i, feature_slice in layout.picks
            ]
        )


def _estimate_scale(counts: np.ndarray) -> float:
    """Return a power of two near the root mean square of non-negative values, given their counts per grid cell."""
    cells = np.flatnonzero(counts)
    values = (
        ((cells - GRID_CELLS // 2).astype(np.uint32) << 16)
        .view(np.float32)
        .astype(float)
    )
    return 2.0 ** int(
        np.frexp(np.sqrt(np.average(values**2, weights=counts[cells])))[1] - 1
    )


def _sum_weights_and_prepare_blocks(
    passes: BlockStore,
    layouts: Sequence[BlockLayout],
    losses: dict[int, SquaredLoss],
    bins: Sequence[Bins],
    as_bins: bool,
) -> np.ndarray:
    """Return each model's total training weight, total validation weight and weighted sum of training labels.

    The same pass rewrites the blocks with `regroup_blocks`.
    """

    def accumulate_weights(block, sums):
        for (model_idx, loss), totals in zip(losses.items(), sums.reshape(-1, 3)):
            layout = layouts[model_idx]
            data_split = block.parts[layout.part]
            weights = block.weights[layout.weight] / loss.weight_unit
            if data_split != UNUSED:
                totals[data_split] += np.round(weights).sum()
            if data_split == TRAINS:
                totals[2] += np.round(
                    weights * block.labels[layout.label] / loss.label_unit
                ).sum()

    def process_group(group, sums):
        blocks = list(map(Block.of, group))
        for block in blocks:
            accumulate_weights(block, sums)
        return regroup_blocks(blocks, bins, as_bins)

    return passes.in_groups(process_group, 3 * len(losses), rewrite=True).reshape(-1, 3)

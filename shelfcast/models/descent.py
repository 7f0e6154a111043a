"""Train a network on all rows with one pass per epoch, by iterative parameter mixing (McDonald, Hall and Mann, 2010).

Rows are hash-partitioned into shards of bounded size. In each epoch, every shard runs Adam over all
its examples from the same initial weights, and Spark averages the results. Tasks return only weights
and sums. Shard assignment depends on the row keys, so results are independent of input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfcast.functions.arrow import register_pickle_by_value
from shelfcast.models.binned import TRAINS, UNUSED, VALIDATES
from shelfcast.models.layers import Dense, Layer
from shelfcast.models.losses import LearningCurve
from shelfcast.models.network import Network
from shelfcast.models.passes import (
    BLOCK_SCHEMA,
    BlockStore,
    serialize_block,
    deserialize_blocks,
)
from shelfcast.runtime import get_shuffle_partitions
from shelfcast.terms import SEED

# Maximum and minimum vectors per shard. Small tables still get up to FEW_SHARDS shards if each meets the minimum.
MOST_VECTORS = 1 << 18
LEAST_VECTORS = 1 << 12
FEW_SHARDS = 8
# Small shards reduce the batch size, down to LEAST_BATCH_ROWS, so an epoch still has LEAST_STEPS optimizer steps.
LEAST_STEPS, LEAST_BATCH_ROWS = 64, 16
# Adam's decay rates for the first and second moments of the gradients (beta1 and beta2).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99
# Per-shard sums are quantized to integer multiples of this step.
QUANTIZATION_STEP = 2.0**-24

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class NetworkTrainer:
    """Training settings for a network of ``hidden`` layers. The epoch with the lowest validation loss is selected.

    Training stops early after ``patience`` epochs without improvement. The learning rate starts at
    ``rate`` and decays linearly over the second half of the epochs.
    """

    hidden: Sequence[Layer]
    epochs: int
    rate: float
    batch_rows: int = 256
    patience: int | None = None


@dataclass(frozen=True)
class TrainingResult:
    """Per-epoch network checkpoints and their learning curve."""

    networks: Sequence[Network]
    curve: LearningCurve

    @property
    def best(self) -> Network:
        return self.networks[self.curve.best]


class Shards(BlockStore):
    """Sharded examples. ``counts`` holds the label counts by dataset split and class.

    Each input row holds one feature vector with its ``labels`` and dataset split (``part``), or
    equal-length arrays of them, in which case examples can be sequences of ``steps`` vectors. Rows
    are assigned to shards by ``key``, and ``size`` is the approximate number of vectors.
    """

    def __init__(
        self,
        rows: DataFrame,
        size: int,
        key: Column,
        vectors: Column,
        labels: Column,
        part: Column,
        width: int,
        num_outputs: int = 1,
        steps: int = 0,
    ):
        num_full_shards = math.ceil(size / MOST_VECTORS)
        num_shards = max(1, num_full_shards, min(FEW_SHARDS, size // LEAST_VECTORS))
        self.width = width
        self.outputs = num_outputs
        self.steps = steps

        def serialize_shard(table: pa.Table) -> pa.Table:
            table = table.sort_by("key")
            arrays = (
                _values(table["shard"])[:1],
                _values(table["vectors"]).reshape(-1, width).astype(np.float32),
                _values(table["labels"]).reshape(-1, num_outputs).astype(np.int8),
                _values(table["part"]).astype(np.int8),
            )
            return pa.Table.from_batches([serialize_block(*arrays)])

        columns = {"key": key, "vectors": vectors, "labels": labels, "part": part}
        sharded_df = rows.select(
            *(column.alias(name) for name, column in columns.items())
        )
        sharded_df = sharded_df.withColumn(
            "shard", pmod(xxhash64("key"), lit(num_shards)).cast("int")
        )
        # A task sorts all its rows and retains the blocks it reads, so give each full shard its own partition.
        num_partitions = min(
            num_shards, max(num_full_shards, get_shuffle_partitions(rows.sparkSession))
        )
        by_shard = sharded_df.repartitionById(num_partitions, "shard").groupBy("shard")
        super().__init__(by_shard.applyInArrow(serialize_shard, BLOCK_SCHEMA))
        self.counts = self.add_up(_count_labels, 2 * UNUSED).reshape(UNUSED, 2)

    def fit(
        self,
        config: NetworkTrainer,
        class_weights: Sequence[float] = (1, 1),
        weight_validation: bool = True,
        **kind: bool,
    ) -> TrainingResult:
        """Train a `Network` with the options in ``kind`` to minimise the mean class-weighted loss.

        Each pass evaluates the previous epoch's network and trains the next. Validation rows are used
        only for evaluation. If there are no training rows, all logits are 0.
        """
        network = Network.start(
            [*config.hidden, Dense(self.outputs)], self.width, self.steps, **kind
        )
        num_train, num_validation = (
            int(label_count) // self.outputs for label_count in self.counts.sum(axis=1)
        )
        if not num_train:
            return TrainingResult(
                [network.on(0 * network.flat_weights())],
                LearningCurve(0, 0, np.full((1, 2), np.nan)),
            )

        loss_weights = np.array(
            [class_weights, class_weights if weight_validation else (1, 1)], float
        )
        split_sizes = np.where(self.counts.any(axis=1), self.counts.sum(axis=1), np.nan)
        network = self._with_scaling(network, num_train)
        checkpoints = []
        curve = LearningCurve(num_train, num_validation, np.empty((0, 2)))
        for epoch in range(config.epochs + 1):
            losses, param_sums = self._epoch(
                network, config, loss_weights[TRAINS], epoch
            )
            if epoch:
                checkpoints.append(network)
                curve = curve._replace(
                    errors=np.vstack(
                        [
                            curve.errors,
                            (losses * loss_weights).sum(axis=1) / split_sizes,
                        ]
                    )
                )
            if curve.end_of_patience(config.patience):
                break
            network = network.on((param_sums / num_train).astype(np.float32))
        return TrainingResult(checkpoints, curve)

    def validation_scores(self, result: TrainingResult) -> DataFrame:
        """Return each validation ``label`` with its predicted ``probability`` after each ``epoch``."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, vectors, labels, splits in deserialize_blocks(batches):
                indices = np.flatnonzero(splits == VALIDATES)
                for epoch, network in enumerate(result.networks, start=1):
                    scores = network.probabilities(vectors, indices).ravel()
                    columns = (
                        np.full(len(scores), epoch, np.int32),
                        labels[indices].ravel(),
                        scores,
                    )
                    yield pa.record_batch(
                        list(columns), ["epoch", "label", "probability"]
                    )

        return self.blocks.mapInArrow(
            score_batches, "epoch int, label tinyint, probability double"
        )

    def _with_scaling(self, network: Network, num_train: int) -> Network:
        """Fit the network's input standardisation on the training examples, using the last vector of each sequence."""

        def accumulate_moments(shard, sums):
            _, vectors, _, splits = shard
            features = network.scaled(
                vectors[np.flatnonzero(splits == TRAINS) - bool(network.steps)].astype(
                    float
                )
            )
            sums += np.round(
                np.append(features.sum(axis=0), (features * features).sum(axis=0))
                / QUANTIZATION_STEP
            )

        means, mean_squares = (
            self.add_up(accumulate_moments, 2 * self.width, carry_every=1).reshape(
                2, -1
            )
            * QUANTIZATION_STEP
            / num_train
        )
        variances = mean_squares - means**2
        is_constant = variances <= QUANTIZATION_STEP * (1 + mean_squares)
        return replace(
            network,
            means=means,
            deviations=np.sqrt(np.where(is_constant, 1, variances)),
        )

    def _epoch(
        self,
        network: Network,
        config: NetworkTrainer,
        class_weights: np.ndarray,
        epochs_done: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one pass, returning the current loss by split and label, and the row-weighted sum of updated parameters."""
        initial_params = network.flat_weights().astype(np.float32)

        def evaluate_and_train(shard, sums):
            (shard_id,), vectors, labels, splits = shard
            features = network.scaled(vectors).astype(np.float32)
            if epochs_done:
                indices = np.flatnonzero(splits != UNUSED)
                losses = network.losses(
                    labels[indices].T,
                    network.on(initial_params).log_odds(features, indices),
                )
                group_ids = 2 * splits[indices] + labels[indices].T
                sums[: 2 * UNUSED] += np.round(
                    np.bincount(group_ids.ravel(), losses.ravel(), 2 * UNUSED)
                    / QUANTIZATION_STEP
                )
            if epochs_done < config.epochs and len(
                indices := np.flatnonzero(splits == TRAINS)
            ):
                rng = np.random.default_rng([SEED, epochs_done, shard_id])
                params = _run_adam_epoch(
                    network,
                    features,
                    indices,
                    labels,
                    class_weights,
                    config,
                    epochs_done,
                    rng,
                )
                sums[2 * UNUSED :] += np.round(
                    params.astype(float) / QUANTIZATION_STEP
                ) * len(indices)

        losses, param_sums = np.split(
            self.add_up(
                evaluate_and_train, 2 * UNUSED + len(initial_params), carry_every=1
            )
            * QUANTIZATION_STEP,
            [2 * UNUSED],
        )
        return losses.reshape(UNUSED, 2), param_sums


def _values(column: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(column, recursive=True)
        if pa.types.is_list(column.type)
        else column
    ).to_numpy()


def _count_labels(shard: list[np.ndarray], sums: np.ndarray) -> None:
    *_, labels, splits = shard
    sums += np.bincount((2 * splits[:, None] + labels).ravel(), minlength=len(sums))[
        : len(sums)
    ]


def _run_adam_epoch(
    network: Network,
    features: np.ndarray,
    indices: np.ndarray,
    labels: np.ndarray,
    class_weights: np.ndarray,
    config: NetworkTrainer,
    epochs_done: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the parameters after one shuffled Adam epoch over the examples at ``indices`` (Kingma and Ba, 2015)."""
    params = network.flat_weights().astype(np.float32)
    class_weights = class_weights.astype(np.float32)
    local_network = network.on(params)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    batch_size = min(
        config.batch_rows, max(LEAST_BATCH_ROWS, len(indices) // LEAST_STEPS)
    )
    batches = np.array_split(
        rng.permutation(indices), math.ceil(len(indices) / batch_size)
    )
    for step, batch in enumerate(batches, start=1):
        gradient = local_network.gradient(
            features, batch, labels[batch].T, class_weights[labels[batch].T], rng
        )
        first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - SQUARE_DECAY) * (gradient * gradient - second_moment)
        remaining_fraction = (
            1 - (epochs_done + (step - 1) / len(batches)) / config.epochs
        )
        step_size = (
            config.rate
            * min(1, 2 * remaining_fraction)
            * (1 - SQUARE_DECAY**step) ** 0.5
            / (1 - MEAN_DECAY**step)
        )
        params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return params

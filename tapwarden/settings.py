"""Job settings and their defaults."""

import math
from dataclasses import dataclass

SEED = 42


@dataclass(frozen=True)
class RowBudget:
    """A target row count equal to ``1 / one_in`` of a dataset, capped at ``limit``."""

    limit: int
    one_in: int = 1

    def of(self, num_rows: int) -> int:
        """Return the target row count for a dataset of ``num_rows`` rows, rounded up."""
        return min(self.limit, (num_rows + self.one_in - 1) // self.one_in)


# Benign downsampling target, minority class threshold for training, and per-class sample size.
BENIGN_TARGET = RowBudget(3_000_000, one_in=5)
CLASS_FLOOR = RowBudget(5_000, one_in=100)
CLASS_SAMPLE = RowBudget(20_000, one_in=25)


@dataclass(frozen=True)
class SplitFractions:
    """Train, validation and test fractions, which must sum to 1."""

    train: float = 0.7
    val: float = 0.15
    test: float = 0.15

    def __post_init__(self) -> None:
        fractions = (self.train, self.val, self.test)
        if min(fractions) < 0 or not math.isclose(sum(fractions), 1.0):
            raise ValueError(
                f"split fractions must be non-negative and sum to 1, got {fractions}"
            )


@dataclass(frozen=True)
class PreparationSettings:
    """Preprocessing and split settings. ``rank_error`` bounds median and clip quantile error."""

    clip_quantile: float = 0.995
    rank_error: float = 0.001
    benign_target: RowBudget = BENIGN_TARGET
    fractions: SplitFractions = SplitFractions()
    seed: int = SEED


@dataclass(frozen=True)
class BalanceSettings:
    """Oversampling and class weight settings for handling class imbalance in the train split."""

    class_floor: RowBudget = CLASS_FLOOR
    max_weight: float = 15.0
    min_benign_weight: float = 0.4
    seed: int = SEED


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for the random forest used to rank features."""

    trees: int = 200
    max_depth: int = 5
    seed: int = SEED


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for elastic-net multinomial logistic regression."""

    reg_param: float = 0.01
    elastic_net: float = 0.5
    max_iter: int = 150
    tolerance: float = 1e-6


@dataclass(frozen=True)
class NetworkSettings:
    """Neural network training, learning rate halving, checkpointing and early stopping settings.

    Patience counts consecutive epochs without a lower validation loss; for the learning rate, only
    improvements above ``rate_min_gain`` count. ``stop_patience=None`` disables early stopping.

    Each round trains on ``parallel_blocks`` blocks of at most ``local_steps`` mini-batches in
    parallel and averages the weights. The next round starts from that average plus
    ``block_momentum`` times its last update. Results depend on these settings, not the cluster.
    One block without momentum is standard Adam. More blocks use more cores and need a momentum
    near ``1 - 1 / parallel_blocks``.
    """

    epoch_limit: int = 50
    batch_size: int = 256
    learning_rate: float = 1e-4
    min_learning_rate: float = 1e-6
    rate_patience: int = 3
    rate_min_gain: float = 1e-4
    stop_patience: int | None = 5
    checkpoint_on: str = "val_accuracy"
    parallel_blocks: int = 4
    local_steps: int = 64
    block_momentum: float = 0.75
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.checkpoint_on not in ("val_accuracy", "val_loss"):
            raise ValueError(f"cannot checkpoint on {self.checkpoint_on!r}")
        if (
            min(self.parallel_blocks, self.local_steps) < 1
            or not 0 <= self.block_momentum < 1
        ):
            raise ValueError(
                "training needs a block, a step and a momentum from 0 up to 1"
            )

    @property
    def parallelism(self) -> dict[str, float]:
        """The parallel training settings that a resumed run restores from its checkpoint."""
        field_names = ("parallel_blocks", "local_steps", "block_momentum")
        return {name: getattr(self, name) for name in field_names}


# A resumed run is near convergence, so it uses lower patience and checkpoints on validation loss.
RESUMED_TRAINING = NetworkSettings(
    epoch_limit=20,
    rate_patience=2,
    rate_min_gain=0.0,
    stop_patience=3,
    checkpoint_on="val_loss",
)


@dataclass(frozen=True)
class StreamSettings:
    """Trigger, rate limit and state settings for a streaming query.

    With ``trigger_seconds=None``, the query processes all available data and stops.
    ``intake_limit`` caps the messages per micro-batch; if None, batches are sized to saturate the
    cluster. With ``from_latest``, a detector skips the topic's backlog on first start. Totals are
    pre-aggregated before the shuffle and have few keys, so a few ``state_partitions`` usually
    suffice.
    """

    trigger_seconds: float | None = 5.0
    intake_limit: int | None = 10_000
    from_latest: bool = False
    state_partitions: int = 4


CATCH_UP_SETTINGS = StreamSettings(trigger_seconds=None, intake_limit=None)

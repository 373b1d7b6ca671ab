"""User-configurable settings. The defaults are the values used for the published picks."""

from dataclasses import dataclass
from fractions import Fraction


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class FeatureSettings:
    """Feature lookback windows, and the default values used when there is no history."""

    form_games: int = 5
    span_days: int = 300
    warmup_games: int = 3
    form_prior: float = 1.0
    h2h_prior: float = 0.25
    missing_value: float = 0.25

    def __post_init__(self) -> None:
        _require(
            self.form_games >= 1 and self.span_days >= 1,
            "form_games and span_days must be at least 1",
        )


@dataclass(frozen=True)
class SplitSettings:
    """Settings for splitting usable rows into a test set and calibration folds."""

    test_share: Fraction = Fraction(1, 5)
    folds: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            isinstance(self.test_share, Fraction),
            "test_share must be a Fraction, so that quotas are exact",
        )
        _require(0 <= self.test_share < 1, "test_share must be at least 0 and below 1")
        _require(self.folds >= 2, "calibration needs at least two folds")


@dataclass(frozen=True)
class TreeSettings:
    """Boosted tree hyperparameters. Training uses all rows, but each feature's ``bins`` come from a seeded sample.

    A task bins or aggregates rows in batches of ``rows_per_task``, which does not affect results. Each row
    uses one byte of cache per feature plus 12 bytes, for every forest trained on it.
    """

    trees: int = 200
    max_depth: int = 3
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = 42
    bins: int = 64
    rows_per_task: int = 100_000

    def __post_init__(self) -> None:
        _require(
            self.trees >= 1 and self.rows_per_task >= 1,
            "trees and rows_per_task must be at least 1",
        )
        _require(1 <= self.max_depth <= 8, "max_depth must be between 1 and 8")
        _require(2 <= self.bins <= 256, "bins must be between 2 and 256")
        _require(
            0 < self.row_share <= 1 and 0 < self.feature_share <= 1,
            "shares must be above 0 and at most 1",
        )


@dataclass(frozen=True)
class ModelSettings:
    """All settings that determine the model trained from a given set of matches.

    ``league_class_rows`` applies only to per-league models, which are trained in memory. It is the
    approximate maximum number of rows per class (draws and non-draws) for each model.
    """

    features: FeatureSettings = FeatureSettings()
    split: SplitSettings = SplitSettings()
    trees: TreeSettings = TreeSettings()
    league_class_rows: int = 250_000

    def __post_init__(self) -> None:
        _require(
            self.league_class_rows >= 20 * self.split.folds,
            "league_class_rows must leave 20 rows per fold",
        )


@dataclass(frozen=True)
class RatingSettings:
    """Elo settings. A lead of ``scale`` points means 10:1 odds, and ``step`` (the K-factor) is the maximum daily gain.

    A task replays at most about twice ``meetings_per_task`` rows, one per team, opponent and day.
    This only controls partitioning and does not affect ratings beyond rounding error.
    """

    start: float = 1500.0
    step: float = 20.0
    scale: float = 400.0
    meetings_per_task: int = 1_000_000

    def __post_init__(self) -> None:
        _require(0 < self.step < self.scale, "step must be above 0 and below scale")
        _require(self.meetings_per_task >= 1, "meetings_per_task must be at least 1")


@dataclass(frozen=True)
class RuleThresholds:
    """Inclusive thresholds for the five explanation rules and the High and Medium confidence labels."""

    form: float = 0.6
    table: float = 6.0
    goal_diff: float = 5.0
    low_scoring: float = 2.6
    h2h: float = 0.30
    high_confidence: float = 0.38
    medium_confidence: float = 0.30


@dataclass(frozen=True)
class TierPlan:
    """Release tiers, ordered with the best picks first and keyed '1', '2' and so on."""

    labels: tuple[str, ...] = ("The Locks", "The Watch List", "Final Calls")
    sizes: tuple[int, ...] = (3, 2, 3)

    def __post_init__(self) -> None:
        _require(
            len(self.labels) == len(self.sizes) > 0,
            "every tier needs one label and one size",
        )
        _require(min(self.sizes) >= 1, "a tier holds at least one pick")

    @property
    def keys(self) -> list[str]:
        return [str(tier) for tier in range(1, len(self.sizes) + 1)]

    @property
    def first_ranks(self) -> list[int]:
        return [1 + sum(self.sizes[:index]) for index in range(len(self.sizes))]

    @property
    def picks(self) -> int:
        return sum(self.sizes)

    def up_to(self, tier: int) -> "TierPlan":
        """Return a plan with only the tiers up to and including ``tier``."""
        _require(
            isinstance(tier, int) and str(tier) in self.keys,
            f"tier must be one of {', '.join(self.keys)}",
        )
        return TierPlan(self.labels[:tier], self.sizes[:tier])

"""Configuration for the training, evaluation and advisor jobs, loaded from a TOML file."""

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, fields

from spudcast.columns import FEATURES
from spudcast.sources.files import join_path

RANDOM_FOREST = "random_forest"
GRADIENT_BOOSTING = "gradient_boosting"
REGULARIZED_BOOSTING = "regularized_boosting"
ALGORITHMS = (RANDOM_FOREST, GRADIENT_BOOSTING, REGULARIZED_BOOSTING)

DEFAULT_EXPERIMENT = "first_year_oil"


@dataclass(frozen=True)
class ModelSpec:
    """Algorithm and hyperparameters for one tree ensemble.

    ``feature_share`` is the fraction of features considered at each split, or ``"sqrt"``;
    ``row_share`` is the fraction of wells sampled for each tree. Spark's boosting has no L1 or L2
    penalty, so regularized boosting relies only on these two subsampling rates and ``min_leaf``.
    """

    name: str
    algorithm: str
    trees: int
    depth: int
    min_leaf: int = 1
    learning_rate: float | None = None
    row_share: float = 1.0
    feature_share: float | str = 1.0
    bins: int = 32
    seed: int = 42

    def __post_init__(self):
        if self.algorithm not in ALGORITHMS:
            raise ValueError(
                f"Unknown algorithm {self.algorithm!r}; choose from {ALGORITHMS}"
            )
        if self.is_boosted == (self.learning_rate is None):
            raise ValueError(
                f"{self.name}: boosting needs a learning_rate, and a forest has none"
            )
        if self.trees < 1:
            raise ValueError(f"{self.name}: a model needs at least one tree")
        if self.is_boosted and not 0 < self.learning_rate <= 1:
            raise ValueError(f"{self.name}: the learning_rate must lie in (0, 1]")

    @property
    def is_boosted(self) -> bool:
        """Whether the model uses gradient boosting rather than a random forest."""
        return self.algorithm != RANDOM_FOREST


# Default models. Positional arguments: name, algorithm, trees, depth, min_leaf, learning_rate,
# row_share and feature_share.
BASELINE_FOREST = ModelSpec(
    "random_forest_baseline", RANDOM_FOREST, 200, 12, 4, None, 1.0, "sqrt"
)
CONSERVATIVE_BOOSTING = ModelSpec(
    "gradient_boosting_conservative", GRADIENT_BOOSTING, 300, 4, 10, 0.05, 0.8
)
MODEL_GRID = (
    BASELINE_FOREST,
    ModelSpec("random_forest_deep", RANDOM_FOREST, 500, 20, 2, None, 1.0, 0.6),
    CONSERVATIVE_BOOSTING,
    ModelSpec("gradient_boosting_aggressive", GRADIENT_BOOSTING, 500, 6, 5, 0.1, 0.9),
    ModelSpec(
        "regularized_boosting_tuned", REGULARIZED_BOOSTING, 600, 6, 5, 0.05, 0.8, 0.7
    ),
    ModelSpec(
        "regularized_boosting_deep", REGULARIZED_BOOSTING, 800, 8, 3, 0.03, 0.85, 0.8
    ),
)


@dataclass(frozen=True)
class DataSettings:
    """Settings for building a training set from the feature table."""

    features: Sequence[str] = FEATURES
    trim_quantile: float = 0.99
    log_target: bool = True
    test_share: float = 0.2
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.test_share < 1 and 0 < self.trim_quantile <= 1):
            raise ValueError(
                "test_share must lie in (0, 1) and trim_quantile in (0, 1]"
            )


@dataclass(frozen=True)
class ReleaseGate:
    """Test metric thresholds that a model must meet to be released."""

    min_r2: float = 0.6
    max_rmse_share: float = 0.4


@dataclass(frozen=True)
class Benchmarks:
    """Summary statistics of a field's first-year oil in barrels, used to benchmark forecasts."""

    p25: float = 41_500.0
    p50: float = 83_000.0
    p75: float = 144_900.0
    p90: float = 200_000.0
    mean: float = 100_200.0
    maximum: float = 534_000.0


@dataclass(frozen=True)
class FeaturePaths:
    """Preprocessing output paths. The quarantine path is used only for CSV input."""

    table: str
    encoders: str
    scaler: str
    quarantine: str
    report: str

    @classmethod
    def under(cls, base_dir: str) -> "FeaturePaths":
        """Build all output paths as subdirectories of ``base_dir``."""
        return cls(*[join_path(base_dir, field.name) for field in fields(cls)])


@dataclass(frozen=True)
class Config:
    """Job configuration: three required paths, plus optional settings with defaults."""

    reports: str
    feature_folder: str
    run_store: str
    experiment: str = DEFAULT_EXPERIMENT
    read_messages: bool = False
    known_reservoirs: Sequence[str] = ()
    data: DataSettings = DataSettings()
    gate: ReleaseGate = ReleaseGate()
    benchmarks: Benchmarks = Benchmarks()
    models: Sequence[ModelSpec] = MODEL_GRID


def load_config(path: str) -> Config:
    """Load a TOML config file. Unknown keys and missing required keys raise ``ValueError``."""
    with open(path, "rb") as file:
        settings = tomllib.load(file)
    try:
        settings["data"] = DataSettings(**settings.get("data", {}))
        settings["gate"] = ReleaseGate(**settings.get("gate", {}))
        settings["benchmarks"] = Benchmarks(**settings.get("benchmarks", {}))
        if "models" in settings:
            settings["models"] = tuple(
                ModelSpec(**model) for model in settings["models"]
            )
        return Config(**settings)
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from error

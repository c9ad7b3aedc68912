"""Job configuration dataclasses and the TOML config loader."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, is_dataclass
from datetime import date
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from tallywatch.errors import InvalidInputError
from tallywatch.roles import Roles

# Drift reference sources: the stored reference table, the training export or the stored train split.
REFERENCE_SOURCES = ("stored", "train_contacts", "split")


def _require_positive(section: object, *field_names: str) -> None:
    for name in field_names:
        if getattr(section, name) <= 0:
            raise InvalidInputError(
                f"{name} must be positive, not {getattr(section, name)}"
            )


@dataclass(frozen=True)
class SplitSettings:
    """Settings for splitting labelled rows for training, model selection and cross-validation.

    With ``best_round_per_fold``, the quality gate and the ensemble truncate each fold's model to
    its best boosting round.
    """

    test_share: float = 0.2
    validation_share: float = 0.2
    stratify: bool = True
    folds: int = 5
    ensemble_folds: int = 2
    ensemble_seed: int = 0
    best_round_per_fold: bool = False

    def __post_init__(self) -> None:
        _require_positive(self, "test_share", "validation_share")


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for the gradient boosting classifier.

    ``patience`` is the number of rounds without a validation ROC-AUC improvement before early
    stopping. ``prior_weight`` is the weight of the prior, in rows, used to smooth target encoding.
    """

    rounds: int = 5
    depth: int = 6
    learning_rate: float = 0.1
    patience: int = 200
    min_leaf_rows: int = 20
    prior_weight: float = 50.0

    def __post_init__(self) -> None:
        _require_positive(self, *vars(self))


@dataclass(frozen=True)
class GateSettings:
    """Thresholds for model and data quality gates. A value equal to its threshold passes."""

    min_roc_auc: float = 0.80
    min_accuracy: float = 0.75
    max_cv_std: float = 0.05
    alert_below: float = 0.75
    min_accuracy_gain: float = 0.02
    min_auc_gain: float = 0.01
    max_degradation: float = 0.05
    max_null_rate: float = 0.1
    max_duplicate_rate: float = 0.05


@dataclass(frozen=True)
class DriftSettings:
    """Settings for column-level and dataset-level drift detection.

    A numerical feature with at most ``max_discrete_values`` distinct values is treated as
    categorical. Above ``max_rows_for_tests`` reference rows, significance tests flag negligible
    differences, so a distance metric is used instead. ``history_since`` and ``history_until`` bound
    the date range for which the stored history and profiles are recomputed. ``reference`` is one of
    ``REFERENCE_SOURCES``, or ``auto`` to use the first one that exists.
    """

    reference: str = "auto"
    p_value: float = 0.05
    target_p_value: float = 0.05
    distance: float = 0.1
    dataset_share: float = 0.5
    max_discrete_values: int = 5
    max_rows_for_tests: int = 1000
    reference_days: int = 30
    current_days: int = 7
    quality_report: bool = True
    history_since: date | None = None
    history_until: date | None = None

    def __post_init__(self) -> None:
        _require_positive(self, "reference_days", "current_days")
        if self.reference not in ("auto", *REFERENCE_SOURCES):
            raise InvalidInputError(
                f"reference must be auto, {', '.join(REFERENCE_SOURCES)}"
            )


@dataclass(frozen=True)
class MonitoringSettings:
    """Flags that enable each check in the scheduled monitoring run."""

    quality: bool = True
    drift: bool = True
    performance: bool = True

    def __post_init__(self) -> None:
        if not any(vars(self).values()):
            raise InvalidInputError("at least one monitoring check must be switched on")


@dataclass(frozen=True)
class ExplorationSettings:
    """Size limits and column selections for the exploratory analysis tables."""

    top_categories: int = 10
    histogram_bins: int = 50
    density_points: int = 200
    max_listed_categories: int = 100
    facet: str = "job"
    facet_feature: str = "age"
    facet_count: int = 6
    crosstabs: tuple[tuple[str, ...], ...] = (
        ("job", "education"),
        ("marital", "education"),
        ("poutcome", "contact"),
    )


@dataclass(frozen=True)
class StreamingSettings:
    """Streaming trigger settings.

    Without an ``interval`` such as ``"1 hour"``, a stream stops after processing all available data.
    """

    interval: str | None = None
    max_bytes_per_trigger: int = 256 * 2**30


@dataclass(frozen=True)
class PerturbationRule:
    """A column perturbation; see :mod:`tallywatch.operators.perturb` for the supported kinds."""

    kind: str
    strength: float | None = None
    category: str = "DRIFT_CATEGORY"
    condition: str | None = None


@dataclass(frozen=True)
class Scenario:
    """A drift scenario: perturbation rules by feature, and an optional rule for the target."""

    features: Mapping[str, PerturbationRule] = field(default_factory=dict)
    target: PerturbationRule | None = None


# Default scenarios for backtesting monitors and models.
STANDARD_SCENARIOS = {
    "severe_data_drift": Scenario(
        features={
            "age": PerturbationRule("gaussian_noise", 0.6),
            "balance": PerturbationRule("shift_mean", 0.5),
            "duration": PerturbationRule("outlier_injection", 0.4),
            "job": PerturbationRule("category_shift", 0.3),
            "marital": PerturbationRule("category_shift", 0.3),
        }
    ),
    "concept_drift": Scenario(target=PerturbationRule("label_flip", 0.25)),
}


@dataclass(frozen=True)
class BatchSettings:
    """Settings for monitoring batches sampled from the reference, with and without ``drift``.

    The drifted batch has ``drifted_size`` rows if set, otherwise ``drifted_share`` of the reference.
    """

    size: int = 500
    drifted_size: int | None = None
    drifted_share: float = 0.25
    drift: Scenario = Scenario(
        features={"age": PerturbationRule("gaussian_noise", 0.2)}
    )


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for all jobs.

    Jobs that share an ``output_dir`` reuse the same split, model and reference table, and streams
    resume from their checkpoints. If it is unset, each call uses a new directory under
    ``spark.checkpoint.dir``. ``inputs`` maps an input name to a path outside the data directory.
    With ``remove_own_superseded``, a run deletes its own delta commits after compacting them.
    """

    output_dir: str | None = None
    inputs: Mapping[str, str] = field(default_factory=dict)
    raw_dir: str | None = None
    raw_pattern: str = "*train*.csv"
    seed: int = 42
    train_if_missing: bool = True
    top_features: int = 15
    merge_loads: int = 2
    remove_own_superseded: bool = False
    retries: int = 2
    retry_delay_seconds: float = 1.0
    roles: Roles = Roles()
    splitting: SplitSettings = SplitSettings()
    boosting: BoostingSettings = BoostingSettings()
    gates: GateSettings = GateSettings()
    drift: DriftSettings = DriftSettings()
    monitoring: MonitoringSettings = MonitoringSettings()
    exploration: ExplorationSettings = ExplorationSettings()
    streaming: StreamingSettings = StreamingSettings()
    batch: BatchSettings = BatchSettings()
    scenarios: Mapping[str, Scenario] = field(default_factory=STANDARD_SCENARIOS.copy)

    def __post_init__(self) -> None:
        _require_positive(self, "merge_loads")


DEFAULT_SETTINGS = Settings()


def load_settings(path: str) -> Settings:
    """Load :class:`Settings` from a TOML file, using defaults for omitted keys."""
    try:
        raw_config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise InvalidInputError(f"cannot read {path}: {error}") from error
    return _convert_toml_value(raw_config, Settings, "settings")


def _convert_toml_value(value: Any, expected_type: Any, key_path: str) -> Any:
    """Convert a TOML value to the annotated type, rejecting unknown keys and type mismatches."""
    origin = get_origin(expected_type)
    type_args = get_args(expected_type)
    if origin is UnionType:
        return _convert_toml_value(
            value, next(arg for arg in type_args if arg is not NoneType), key_path
        )
    if is_dataclass(expected_type) and isinstance(value, dict):
        hints = get_type_hints(expected_type)
        if unknown_keys := sorted(set(value) - set(hints)):
            raise InvalidInputError(
                f"{key_path} has unknown keys: {', '.join(unknown_keys)}"
            )
        kwargs = {
            key: _convert_toml_value(item, hints[key], f"{key_path}.{key}")
            for key, item in value.items()
        }
        try:
            return expected_type(**kwargs)
        except TypeError as error:
            raise InvalidInputError(f"{key_path} is incomplete: {error}") from error
    if origin is Mapping and isinstance(value, dict):
        return {
            key: _convert_toml_value(item, type_args[1], f"{key_path}.{key}")
            for key, item in value.items()
        }
    if origin is tuple and isinstance(value, list):
        return tuple(
            _convert_toml_value(item, type_args[0], key_path) for item in value
        )
    if expected_type is float and type(value) is int:
        return float(value)
    if type(value) is not expected_type:
        raise InvalidInputError(f"{key_path} cannot be {value!r}")
    return value

"""Job configuration loaded from a TOML file. Each TOML table overrides the defaults of one settings class."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any

from paysieve.jobs.training import TrainingConfig
from paysieve.operators.audit import AuditLimits
from paysieve.operators.monitoring import DriftPolicy
from paysieve.operators.verdicts import VerdictPolicy


@dataclass(frozen=True)
class Config:
    """Job settings. ``stream`` holds ``StreamSettings`` fields and ``kafka`` holds Spark Kafka connector options."""

    audit: AuditLimits = AuditLimits()
    verdict: VerdictPolicy = VerdictPolicy()
    drift: DriftPolicy = DriftPolicy()
    training: TrainingConfig = TrainingConfig()
    stream: Mapping[str, int] = field(default_factory=dict)
    kafka: Mapping[str, str] = field(default_factory=dict, repr=False)


def load_config(path: str | None) -> Config:
    """Load a TOML config file, or return the defaults if ``path`` is None. Unknown settings raise ``ValueError``."""
    if path is None:
        return Config()
    with open(path, "rb") as file:
        return _apply_overrides(Config(), tomllib.load(file))


def _apply_overrides(default: Any, overrides: Any) -> Any:
    if is_dataclass(default):
        unknown_keys = overrides.keys() - {
            config_field.name for config_field in fields(default)
        }
        if unknown_keys:
            raise ValueError(
                f"{type(default).__name__} has no setting {', '.join(sorted(unknown_keys))}"
            )
        return replace(
            default,
            **{
                name: _apply_overrides(getattr(default, name), value)
                for name, value in overrides.items()
            },
        )
    if isinstance(default, tuple):
        return tuple(_apply_overrides(type(default[0])(), item) for item in overrides)
    return overrides

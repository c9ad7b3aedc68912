"""Tests for settings files and the command-line interface."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tallywatch import Settings, load_settings
from tallywatch.__main__ import main
from tallywatch.errors import InvalidInputError
from tallywatch.jobs import discover_jobs
from tallywatch.settings import PerturbationRule, Scenario

REPOSITORY = Path(__file__).parent.parent


def write_settings(config_dir: Path, text: str) -> str:
    (config_dir / "settings.toml").write_text(text)
    return str(config_dir / "settings.toml")


def test_example_file_matches_defaults():
    assert load_settings(str(REPOSITORY / "settings.example.toml")) == Settings()


def test_settings_file_overrides_only_specified_keys(tmp_path):
    text = """
        boosting.learning_rate = 1
        drift.history_since = 2025-05-01
        scenarios.mild.features.age = { kind = "shift_mean" }
    """
    settings = load_settings(write_settings(tmp_path, text))
    assert (settings.boosting.learning_rate, settings.boosting.depth) == (1.0, 6)
    assert settings.drift.history_since == date(2025, 5, 1)
    assert settings.scenarios == {
        "mild": Scenario({"age": PerturbationRule("shift_mean")})
    }


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("boosting.dept = 3", "unknown keys: dept"),
        ('seed = "42"', "settings.seed"),
        ("gates = 1", "settings.gates"),
        ("scenarios.mild.target = { strength = 0.1 }", "kind"),
        ("boosting.patience = 0", "patience"),
        ('roles.numerical = ["height"]', "height"),
        ("seed = ", "settings.toml"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(tmp_path, text, message):
    with pytest.raises(InvalidInputError, match=message):
        load_settings(write_settings(tmp_path, text))


def test_every_job_is_listed_and_documented(capsys):
    main([])
    listing = capsys.readouterr().out
    readme = (REPOSITORY / "README.md").read_text()
    assert [
        name
        for name in discover_jobs()
        if name not in listing or f"`{name}`" not in readme
    ] == []


def test_cli_runs_job(spark, small_dir, tmp_path):
    config_path = write_settings(tmp_path, "gates.max_null_rate = 1")
    main(
        [
            "missing_gate",
            "--data",
            small_dir,
            "--config",
            config_path,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert {
        row.passed for row in spark.read.parquet(str(tmp_path / "result")).collect()
    } == {True}


def test_cli_exits_with_error_on_missing_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["roc_auc", "--data", str(tmp_path)])
    assert exc_info.value.code == 1 and "there is no table" in capsys.readouterr().err

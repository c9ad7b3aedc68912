"""Tests with hand-calculated results, covering ties, missing classes and threshold boundaries."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest

from tallywatch import Roles, Settings
from tallywatch.jobs import discover_jobs
from tallywatch.settings import GateSettings
from tests import made_up

ROLES = Roles(features={"age": "int", "job": "string"}, numerical=("age",))
# (score, label) pairs. Of the 4 positive-negative pairs, 3 are ranked correctly and 1 is tied.
TIED_SCORES = [(0.9, 1), (0.7, 1), (0.7, 0), (0.5, 0)]
NO_POSITIVES = [(0.6, 0), (0.2, 0)]
# The positive outranks 4 of the 5 negatives, and 5 of the 6 rows are classified correctly.
AT_AUC_LIMIT = [(0.9, 0), (0.8, 1), (0.4, 0), (0.3, 0), (0.2, 0), (0.1, 0)]


def log(model_id: int, score_label_pairs: list[tuple], day: int = 0) -> list[dict]:
    scored_at = made_up.START + timedelta(days=day)
    return [
        {
            "id": n,
            "model_id": model_id,
            "scored_at": scored_at,
            "y_pred_proba": score,
            "y_true": label,
        }
        for n, (score, label) in enumerate(score_label_pairs)
    ]


def registry(*stages: str) -> list[dict]:
    return [{"model_id": n, "stage": stage} for n, stage in enumerate(stages, start=1)]


def contacts(**columns: list) -> list[dict]:
    defaults = {"batch_id": 1, "age": 1, "job": "a", "y": 0}
    rows = zip(*columns.values())
    return [
        {"id": n, **defaults, **dict(zip(columns, row))} for n, row in enumerate(rows)
    ]


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a job and checks its output, sorted by the first two columns."""

    def assert_job_output(
        job_name: str,
        expected_rows: list[tuple],
        gates: GateSettings = GateSettings(),
        **tables: list[dict],
    ) -> None:
        data_dir = made_up.write(
            tmp_path, {name: made_up.table(records) for name, records in tables.items()}
        )
        result_df = discover_jobs()[job_name](
            spark, data_dir, Settings(roles=ROLES, gates=gates)
        )
        assert [tuple(row) for row in result_df.sort(1, 2).collect()] == list(
            map(pytest.approx, expected_rows)
        )

    return assert_job_output


def test_weighted_metrics(expect):
    expect(
        "weighted_class_metrics",
        [
            (1, 4, (2 / 3 + 1) / 2, 3 / 4, (4 / 5 + 2 / 3) / 2),
            (2, 2, 1.0, 1 / 2, 2 / 3),
        ],
        predictions=log(1, TIED_SCORES) + log(2, NO_POSITIVES),
    )


def test_average_precision(expect):
    expect(
        "average_precision",
        [(1, 4, 2, (1 + 2 / 3) / 2), (2, 2, 0, None)],
        predictions=log(1, [*TIED_SCORES, (None, 1), (1.5, 1), (0.8, 2)])
        + log(2, NO_POSITIVES),
    )


def test_precision_recall_curve(expect):
    tied_curve = [
        (0, None, 0, 1, 0),
        (1, 0.9, 1, 1, 0.5),
        (2, 0.7, 3, 2 / 3, 1),
        (3, 0.5, 4, 0.5, 1),
    ]
    single_class_curve = [
        (0, None, 0, 1, 0),
        (1, 0.6, 1, 0, None),
        (2, 0.2, 2, 0, None),
    ]
    expect(
        "pr_curve",
        [(1, *point) for point in tied_curve]
        + [(2, *point) for point in single_class_curve],
        predictions=log(1, TIED_SCORES) + log(2, NO_POSITIVES),
    )


def test_performance_gate_passes_at_exact_threshold(expect):
    expect(
        "performance_gate",
        [
            (1, "champion", 4, 7 / 8, 0.75, True, True, True),
            (2, "archived", 6, 0.8, 5 / 6, True, True, True),
            (3, "archived", 2, None, 0.5, False, False, False),
            (4, "challenger", 0, None, None, False, False, False),
        ],
        predictions=log(1, TIED_SCORES) + log(2, AT_AUC_LIMIT) + log(3, NO_POSITIVES),
        model_versions=registry("champion", "archived", "archived", "challenger"),
    )


def test_performance_window_boundaries(expect):
    current_window = log(1, TIED_SCORES[:2], day=37) + log(1, TIED_SCORES[2:], day=31)
    reference_window = log(1, NO_POSITIVES[:1], day=30) + log(
        1, NO_POSITIVES[1:], day=1
    )
    expect(
        "performance_by_window",
        [
            (1, "current", 4, 0.75, (4 / 5 + 2 / 3) / 2, 7 / 8, (1 + 2 / 3) / 2, False),
            (1, "reference", 2, 0.5, 2 / 3, None, None, True),
        ],
        predictions=current_window + reference_window + log(1, TIED_SCORES, day=0),
    )


@pytest.mark.parametrize(
    ("least_auc_gain", "promoted"), [(0.125, True), (0.126, False)]
)
def test_promotes_challenger_at_exact_gain_threshold(expect, least_auc_gain, promoted):
    challenger_scores = [(0.9, 1), (0.8, 1), (0.2, 0), (0.1, 0), (0.0, 1)]
    expect(
        "promotion_decision",
        [(2, 4, 1 / 4, 1 / 8, 1 / 6, promoted), (3, 2, 0.0, None, 0.0, False)],
        GateSettings(min_accuracy_gain=0.25, min_auc_gain=least_auc_gain),
        predictions=log(1, TIED_SCORES)
        + log(2, challenger_scores)
        + log(3, TIED_SCORES[:2]),
        model_versions=registry("champion", "challenger", "challenger"),
    )


def test_chi_square(expect):
    # Each of the four cells differs by 5 from its expected count of 10.
    expect(
        "chi2_drift",
        [("job", 4 * 25 / 10, 1, math.erfc(math.sqrt(10 / 2)), True)],
        train_contacts=contacts(job=["a"] * 15 + [None] * 5),
        current_contacts=contacts(job=["a"] * 5 + ["missing"] * 15),
    )


def test_target_drift(expect):
    z = (3 / 4 - 1 / 4) / math.sqrt(1 / 4 * (1 / 8 + 1 / 8))
    expect(
        "target_drift_report",
        [
            (1, 8, 0.75, z, math.erfc(z / math.sqrt(2)), True),
            (2, 0, None, None, None, False),
        ],
        train_contacts=contacts(y=[1, 0, 0, 0] * 2 + [None]),
        current_contacts=contacts(y=[1, 1, 1, 0] * 2 + [2], batch_id=[1] * 8 + [2]),
    )


def test_batch_numeric_drift_with_nulls_duplicate_ids_and_wider_or_narrower_ranges(
    expect,
):
    # The reference standard deviation is 1. A null batch_id is reported, but matches no rows.
    expect(
        "batch_numeric_drift",
        [
            (None, "age", 0, None, None, False),
            (1, "age", 4, 0.0, 0.0, False),
            (2, "age", 2, 0.5, 1.0, True),
            (3, "age", 4, 0.5, 2.0, True),
            (4, "age", 0, None, None, False),
        ],
        train_contacts=contacts(age=[0, None, 2]),
        current_contacts=2
        * contacts(
            batch_id=[None, 1, 1, 1, 2, 3, 3, 4], age=[7, 0, 2, None, 1, -1, 5, None]
        ),
    )


def test_numeric_summary_statistics(expect):
    # The second, third and fourth central moments of [0, 0, 0, 4] are 3, 6 and 21.
    expect(
        "describe_numeric",
        [("age", 4, 1.0, 2.0, 0, 0.0, 0.0, 1.0, 4, 2.0, 4.0)],
        train_contacts=contacts(age=[0, 4, None, 0, 0]),
    )


def test_duplicate_gate_passes_at_five_percent(expect):
    expect(
        "duplicate_gate",
        [
            ("current_contacts", 3, 0, 0.0, True),
            ("test_contacts", 19, 1, 1 / 19, False),
            ("train_contacts", 20, 1, 0.05, True),
        ],
        train_contacts=contacts(age=[None, None, *range(18)]),
        test_contacts=contacts(age=[0, *range(18)]),
        current_contacts=contacts(job=["", None, " "]),
    )


def test_csv_schema_inference(expect):
    lines = ["id,price,code,blank", "1,2,+3,", '"-4",2.5,4,', "cut,short"]
    expect(
        "csv_schema_inference",
        [
            ("a.csv", 1, "id", 2, 0, "bigint", "key"),
            ("a.csv", 2, "price", 2, 0, "double", "numerical"),
            ("a.csv", 3, "code", 2, 0, "string", "categorical"),
            ("a.csv", 4, "blank", 2, 2, "double", "numerical"),
        ],
        raw_lines=[
            {"file_name": "a.csv", "line_no": n, "line_text": line}
            for n, line in enumerate(lines, start=1)
        ],
    )

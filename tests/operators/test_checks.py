import pytest

from snapmart.operators import checks
from tests.support import assert_rows

SCHEMA = "key int, grade string"
ROWS = [(1, "star"), (1, "star"), (2, "great"), (3, None), (3, "Star"), (None, "great")]


def test_reports_duplicate_and_null_keys(frame):
    assert_rows(
        checks.find_key_violations(frame(SCHEMA, ROWS), ["key"]),
        [(1, 2, 1, False), (3, 2, 2, False), (None, 1, 1, True)],
    )


def test_null_is_not_a_domain_violation(frame):
    assert_rows(
        checks.find_domain_violations(frame(SCHEMA, ROWS), "grade", ["star"]),
        [("grade", "great", 2), ("grade", "Star", 1)],
    )


def test_enforces_domain_constraints_without_key_columns(frame):
    checks.require_constraints(
        frame(SCHEMA, ROWS[:2]), "grades", [], {"grade": ["star"]}
    )
    with pytest.raises(checks.ConstraintViolation, match="grades"):
        checks.require_constraints(
            frame(SCHEMA, ROWS), "grades", [], {"grade": ["star"]}
        )

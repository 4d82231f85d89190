"""Data quality rules for each layer."""

from wardlake.operators.checks import Between, InSet, NotNull
from wardlake.vocabulary import DIAGNOSIS_CODES, GENDERS

# Patient record checks, keyed by the scorecard column that counts their failures.
RECORD_CHECKS = {
    "null_id": NotNull("patient_id"),
    "null_admission": NotNull("admission_date"),
    "bad_age": Between("age", 0, 120),
    "bad_cost": Between("cost", 0, 1_000_000),
    "bad_gender": InSet("gender", GENDERS),
    "bad_diagnosis": InSet("diagnosis_code", DIAGNOSIS_CODES),
}

SILVER_CHECKS = tuple(RECORD_CHECKS.values())
GOLD_CHECKS = (
    Between("patient_count", 1, 10_000),
    Between("total_billing", 0, 100_000_000),
)
LAYER_CHECKS = {"silver": SILVER_CHECKS, "gold": GOLD_CHECKS}

FRESHNESS_LIMIT_HOURS = 24

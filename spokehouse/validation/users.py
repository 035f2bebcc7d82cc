"""Validation of rider profiles."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, right, trim, when, year

from spokehouse.feeds import ARRIVAL_ORDER
from spokehouse.functions import parsing
from spokehouse.functions.rules import Rules, flags, standardize
from spokehouse.functions.times import as_utc, instant
from spokehouse.operators.dedup import latest_per_key
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.tables import TableSpec
from spokehouse.validation.verdicts import with_dq_status

TABLE = TableSpec(
    "validated/users",
    """user_id string, customer_name string, dob date, gender string, email string, phone string,
    address string, city string, state string, region string, kyc_status string, registration_date date,
    is_student boolean, corporate_id string, age int, dq_status string, dq_reason string,
    corporate_user_flag int, student_flag int, validated_at timestamp""",
    keys=("user_id",),
)

# Source values for each canonical gender and KYC status, and the accepted email and phone formats.
GENDER_ALIASES = {"MALE": ("male", "m"), "FEMALE": ("female", "f")}
KYC_ALIASES = {
    "VERIFIED": ("verified", "approved"),
    "PENDING": ("pending",),
    "REJECTED": ("rejected", "failed"),
}
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
NATIONAL_PHONE_DIGITS = 10

SEGMENTS = {
    "corporate_user_flag": "corporate_id IS NOT NULL",
    "student_flag": "is_student",
}

# Profile updates usually repeat the registration date, so arrival order breaks most ties.
PRECEDENCE = ("registration_date", *ARRIVAL_ORDER)


def build_dq_rules(limits: Thresholds) -> Rules:
    """Return the conditions that make a rider invalid, in priority order. Pending or rejected KYC is allowed."""
    return {
        "MISSING_ID": "user_id IS NULL",
        "MISSING_NAME": "customer_name IS NULL",
        "MISSING_DOB": "dob IS NULL",
        "INVALID_AGE": f"age <= {limits.oldest_child_age}",
        "INVALID_EMAIL": "email IS NULL",
        "INVALID_PHONE": "phone IS NULL",
        "INVALID_KYC": "kyc_status = 'UNKNOWN'",
    }


def clean_users(raw: DataFrame) -> DataFrame:
    """Parse and standardize every profile version, preserving lineage columns. Supports streaming DataFrames."""
    return raw.withColumns(
        {
            "customer_name": trim("customer_name"),
            "dob": parsing.date("dob"),
            "gender": standardize("gender", GENDER_ALIASES, "OTHER"),
            "email": when(col("email").rlike(rf"\A{EMAIL_PATTERN}\z"), lower("email")),
            "phone": right(
                parsing.whole_number("phone").cast("string"), lit(NATIONAL_PHONE_DIGITS)
            ),
            "kyc_status": standardize("kyc_status", KYC_ALIASES, "UNKNOWN"),
            "registration_date": parsing.date("registration_date"),
            "is_student": parsing.boolean("is_student"),
        }
    )


def validate_user_records(
    raw: DataFrame, as_of: datetime, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Clean and validate every profile version. ``age`` is the age that the rider reaches in the year of ``as_of``."""
    return with_dq_status(
        clean_users(raw).withColumn("age", as_utc(as_of).year - year("dob")),
        build_dq_rules(limits),
    )


def validated_users(
    raw: DataFrame, as_of: datetime, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one cleaned row per rider, with data quality status and segment flags."""
    deduplicated_df = latest_per_key(
        validate_user_records(raw, as_of, limits), TABLE.keys, PRECEDENCE
    )
    return deduplicated_df.withColumns(
        {**flags(SEGMENTS), "validated_at": instant(as_of)}
    ).to(TABLE.schema)

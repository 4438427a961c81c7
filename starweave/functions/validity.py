"""Row-level validation rules for operator inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starweave.functions.numbers import is_finite


def has_ids() -> Column:
    """Check that the user and business ids are non-null. Ids are never trimmed or case-folded."""
    return F.col("user_id").isNotNull() & F.col("business_id").isNotNull()


def is_valid_rating() -> Column:
    """Check that the row has both ids and finite stars. No star range is enforced."""
    return has_ids() & is_finite("stars")


def request_rejection_reason() -> Column:
    """Return why a request is invalid for point-in-time replay, or null if it is valid."""
    return F.when(~has_ids(), "missing_id").when(
        F.col("requested_at").isNull(), "missing_time"
    )


def change_rejection_reason() -> Column:
    """Return why a change feed row cannot be applied, or null if it is valid."""
    change_type = F.col("change_type")
    return (
        F.when(~has_ids(), "missing_id")
        .when(F.col("changed_at").isNull(), "missing_time")
        .when(
            (change_type == "delete")
            | ((change_type == "upsert") & is_finite("stars")),
            None,
        )
        .when(change_type == "upsert", "bad_stars")
        .otherwise("unknown_type")
    )

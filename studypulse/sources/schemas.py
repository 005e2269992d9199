"""The declared schema of every input table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Composite key that identifies an activity attempt in the activities table and both score tables.
ATTEMPT_KEY = ("activity_id", "history_db_id")

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


WAREHOUSE_SCHEMAS = {
    "enrollments": _table(
        enrollment_id=_LONG,
        person_id=_LONG,
        product_id=_LONG,
        class_id=_LONG,
        status=_TEXT,
        created_on=_TIME,
        start_date=_TIME,
        expiration_date=_TIME,
    ),
    "course_access": _table(enrollment_id=_LONG),
    "products": _table(product_id=_LONG, product_code=_TEXT),
    "persons": _table(
        person_id=_LONG,
        student_id=_TEXT,
        first_name=_TEXT,
        last_name=_TEXT,
        email=_TEXT,
    ),
    "classes": _table(class_id=_LONG, class_code=_TEXT, class_start_date=DateType()),
    "billing_transactions": _table(enrollment_id=_LONG, code=_TEXT),
    "activities": _table(
        activity_id=_LONG,
        history_db_id=_INT,
        enrollment_id=_LONG,
        source_system=_TEXT,
        template_id=_LONG,
        template_name=_TEXT,
        activity_name=_TEXT,
        activity_title=_TEXT,
        activity_type=_TEXT,
        activity_subtype=_TEXT,
        status=_TEXT,
        date_created=_TIME,
        date_completed=_TIME,
        potential_test_user=BooleanType(),
        total_items=_INT,
        total_scored_items=_INT,
        total_scored_items_answered=_INT,
        total_scored_items_answered_correct=_INT,
        total_scored_items_time_elapsed=_LONG,
        loaded_at=_TIME,
    ),
    "legacy_scores": _table(
        activity_id=_LONG,
        history_db_id=_INT,
        score_name=_TEXT,
        score_value=DoubleType(),
    ),
    "current_scores": _table(
        activity_id=_LONG,
        history_db_id=_INT,
        source_system=_TEXT,
        score_name=_TEXT,
        score_value=DoubleType(),
        loaded_at=_TIME,
    ),
}

CONTROL_SCHEMAS = {
    "product_lists": _table(
        row_no=_LONG, family=_TEXT, product_code=_TEXT, active=_INT, destination=_TEXT
    ),
    "lesson_lists": _table(
        row_no=_LONG,
        assignment_name=_TEXT,
        category=_TEXT,
        required_video=_TEXT,
        perform_quiz=_TEXT,
        review_quiz=_TEXT,
    ),
    "date_range": _table(row_no=_LONG, range_start=_TEXT, range_end=_TEXT),
}

# The target table of each change log. A log has four metadata columns followed by the target's columns.
CHANGE_LOG_TARGETS = {
    "enrollment_changes": "enrollments",
    "person_changes": "persons",
    "access_changes": "course_access",
    "billing_changes": "billing_transactions",
}
_CHANGE_METADATA_SCHEMA = _table(
    change_id=_LONG, changed_at=_TIME, loaded_at=_TIME, deleted=BooleanType()
)
CHANGE_SCHEMAS = {
    log: StructType([*_CHANGE_METADATA_SCHEMA, *WAREHOUSE_SCHEMAS[table]])
    for log, table in CHANGE_LOG_TARGETS.items()
}

SCHEMAS = {**WAREHOUSE_SCHEMAS, **CONTROL_SCHEMAS, **CHANGE_SCHEMAS}

# Source types that can be losslessly upcast to each declared type.
_UPCAST_SOURCE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"date"},
}


class SchemaMismatch(ValueError):
    """Raised when input columns are missing or have incompatible types; ``columns`` lists them as ``table.column``."""

    def __init__(self, message: str, columns: Sequence[str] = ()):
        super().__init__(message)
        self.columns = tuple(columns)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the table's schema, cast to the declared types and drop undeclared columns.

    An all-null column may have any source type, since writers cannot reliably infer one.
    """
    actual_types = {name.lower(): type_name for name, type_name in df.dtypes}
    select_exprs, errors = [], {}
    for field in SCHEMAS[table]:
        name, expected_type = field.name, field.dataType.simpleString()
        if name not in actual_types:
            errors[name] = "is missing"
        elif actual_types[name] in {
            expected_type,
            *_UPCAST_SOURCE_TYPES.get(expected_type, ()),
        }:
            select_exprs.append(f"CAST({name} AS {expected_type}) AS {name}")
        elif actual_types[name] == "void" or df.filter(f"{name} IS NOT NULL").isEmpty():
            select_exprs.append(f"CAST(NULL AS {expected_type}) AS {name}")
        else:
            errors[name] = f"is {actual_types[name]}, not {expected_type}"
    if errors:
        message = "; ".join(f"column {name} {error}" for name, error in errors.items())
        raise SchemaMismatch(
            f"{table}: {message}", [f"{table}.{name}" for name in errors]
        )
    return df.selectExpr(*select_exprs)

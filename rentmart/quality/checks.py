"""Data test types. Each test identifies its failing rows; only ``not_null`` treats a null as a failure."""

from dataclasses import dataclass, replace
from decimal import Decimal


@dataclass(frozen=True)
class DataTest:
    """A data test on one model. Exactly one of the last three fields is set.

    ``offence`` is a SQL predicate that matches failing rows and may reference ``run_time``. ``key`` lists the
    columns of a unique key. ``parent`` is the model and column referenced by a foreign key.
    """

    model: str
    column: str
    kind: str
    severity: str = "error"
    offence: str | None = None
    key: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None

    def __str__(self) -> str:
        return f"{self.kind} of {self.model}.{self.column}"


def warn(test: DataTest) -> DataTest:
    """Return a copy of the test with severity 'warn'."""
    return replace(test, severity="warn")


def not_null(model: str, *columns: str) -> list[DataTest]:
    """Return a not-null test for each column."""
    return [
        DataTest(model, column, "not_null", offence=f"{column} IS NULL")
        for column in columns
    ]


def unique(model: str, column: str) -> DataTest:
    """Test that the column is unique. Every row with a duplicated value fails."""
    return DataTest(model, column, "unique", key=(column,))


def primary_key(model: str, column: str) -> list[DataTest]:
    """Test that the column is unique and not null."""
    return [unique(model, column), *not_null(model, column)]


def unique_combination(model: str, *columns: str) -> DataTest:
    """Test that ``columns`` form a unique composite key, treating nulls as equal. Reported under the first column."""
    return DataTest(model, columns[0], "unique_combination", key=columns)


def _sql_literal(value: str | bool | int) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def accepted_values(model: str, column: str, *values: str | bool | int) -> DataTest:
    """Test that the column contains only the given ``values``."""
    return DataTest(
        model,
        column,
        "accepted_values",
        offence=f"{column} NOT IN ({', '.join(map(_sql_literal, values))})",
    )


def between(
    model: str,
    column: str,
    min_value: Decimal | int,
    max_value: Decimal | int | None = None,
    where: str = "true",
) -> DataTest:
    """Test that the column is at least ``min_value`` and, if given, at most ``max_value`` in rows matching ``where``."""
    out_of_range = (
        f"{column} < {min_value}"
        if max_value is None
        else f"{column} NOT BETWEEN {min_value} AND {max_value}"
    )
    return DataTest(model, column, "between", offence=f"({where}) AND {out_of_range}")


def greater_than(
    model: str, column: str, other_column: str, or_equal: bool = False
) -> DataTest:
    """Test that the column is greater than ``other_column``. The comparison is strict unless ``or_equal`` is set."""
    return DataTest(
        model,
        column,
        "greater",
        offence=f"{column} {'<' if or_equal else '<='} {other_column}",
    )


def no_future_dates(model: str, column: str) -> DataTest:
    """Test that no value in the column is later than the run time."""
    return DataTest(model, column, "no_future_dates", offence=f"{column} > run_time")


def relationship(
    model: str, column: str, parent_model: str, parent_column: str | None = None
) -> DataTest:
    """Test referential integrity against ``parent_model``. ``parent_column`` defaults to ``column``."""
    return DataTest(
        model, column, "relationships", parent=(parent_model, parent_column or column)
    )

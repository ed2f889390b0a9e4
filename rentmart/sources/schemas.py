"""The declared schema of every source table. The first column of a table is its id."""

from dataclasses import dataclass

from pyspark.sql.types import StructType


class SchemaError(ValueError):
    """Raised when a table does not match its expected schema."""


def require_same_schema(stored: StructType, incoming: StructType, table: str) -> None:
    """Raise ``SchemaError`` unless ``incoming`` has exactly the column names and types of ``stored``."""
    old, new = (
        {(field.name, field.dataType.simpleString()) for field in schema}
        for schema in (stored, incoming)
    )
    mismatched_columns = sorted({name for name, _ in old ^ new})
    if mismatched_columns:
        raise SchemaError(
            f"the new rows differ from {table} in the columns {', '.join(mismatched_columns)}"
        )


@dataclass(frozen=True)
class SourceSchema:
    """Column types by name, and the timestamp column used to order the versions of each id."""

    types: dict[str, str]
    time: str | None = None

    @property
    def id(self) -> str:
        return next(iter(self.types))

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())


PARTNERS = SourceSchema(
    {
        "partner_id": "string",
        "partner_name": "string",
        "country": "string",
        "tier": "string",
        "status": "string",
        "commission_rate": "decimal(9,4)",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "contact_email": "string",
    },
    time="updated_at",
)

SESSIONS = SourceSchema(
    {
        "session_id": "string",
        "user_id": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "channel": "string",
        "device": "string",
        "country": "string",
        "page_views": "int",
        "utm_source": "string",
        "utm_campaign": "string",
        "is_bot": "boolean",
    },
    time="started_at",
)

SEARCHES = SourceSchema(
    {
        "search_id": "string",
        "session_id": "string",
        "searched_at": "timestamp_ntz",
        "pickup_location": "string",
        "dropoff_location": "string",
        "pickup_date": "date",
        "dropoff_date": "date",
        "car_category": "string",
        "num_results": "int",
        "partner_id_clicked": "string",
        "price_shown": "decimal(18,2)",
    },
    time="searched_at",
)

BOOKINGS = SourceSchema(
    {
        "booking_id": "string",
        "session_id": "string",
        "user_id": "string",
        "partner_id": "string",
        "booked_at": "timestamp_ntz",
        "pickup_date": "date",
        "dropoff_date": "date",
        "pickup_location": "string",
        "car_category": "string",
        "daily_rate": "decimal(18,2)",
        "total_amount": "decimal(18,2)",
        "currency": "string",
        "status": "string",
        "payment_method": "string",
    },
    time="booked_at",
)

CANCELLATIONS = SourceSchema(
    {
        "cancellation_id": "string",
        "booking_id": "string",
        "cancelled_at": "timestamp_ntz",
        "reason": "string",
        "cancelled_by": "string",
        "refund_amount": "decimal(18,2)",
        "refund_status": "string",
        "days_before_pickup": "int",
    },
    time="cancelled_at",
)

EXCHANGE_RATES = SourceSchema(
    {
        "date_day": "date",
        "from_currency_code": "string",
        "to_currency_code": "string",
        "exchange_rate": "decimal(18,6)",
    }
)

SCHEMAS = {
    "raw_partners": PARTNERS,
    "raw_sessions": SESSIONS,
    "raw_searches": SEARCHES,
    "raw_bookings": BOOKINGS,
    "raw_cancellations": CANCELLATIONS,
    "next_sessions": SESSIONS,
    "next_searches": SEARCHES,
    "next_bookings": BOOKINGS,
    "next_cancellations": CANCELLATIONS,
    "exchange_rates": EXCHANGE_RATES,
    "rate_feed_lines": SourceSchema({"line_id": "bigint", "line": "string"}),
    "cancellation_notes": SourceSchema({"cancellation_id": "string", "note": "string"}),
    "events": SourceSchema(
        {
            "event_id": "bigint",
            "ts": "timestamp_ntz",
            "user_id": "bigint",
            "event_type": "string",
        },
        time="ts",
    ),
}

# Maps each event table to the table that holds its daily load.
DAILY_LOADS = {
    "raw_sessions": "next_sessions",
    "raw_searches": "next_searches",
    "raw_bookings": "next_bookings",
    "raw_cancellations": "next_cancellations",
}
EVENT_TABLES = tuple(DAILY_LOADS)
RAW_TABLES = ("raw_partners", *EVENT_TABLES)

"""Source row factories for tests. All ids, names and addresses are fictional. Values may be passed as strings."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rentmart.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,4)": pa.decimal128(9, 4),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,6)": pa.decimal128(18, 6),
}

NOON = "2025-03-30 12:00:00"


def partner(partner_id="P1", updated_at=None, **changes):
    defaults = {
        "partner_name": "Test Cars",
        "status": "active",
        "commission_rate": "0.10",
        "created_at": "2020-01-01",
    }
    return {"partner_id": partner_id, "updated_at": updated_at, **defaults, **changes}


def session(session_id="S1", started_at=NOON, **changes):
    defaults = {
        "user_id": "U1",
        "channel": "direct",
        "device": "mobile",
        "country": "BR",
        "is_bot": False,
    }
    return {"session_id": session_id, "started_at": started_at, **defaults, **changes}


def search(search_id="Q1", searched_at=NOON, **changes):
    defaults = {
        "session_id": "S1",
        "pickup_location": "Recife",
        "pickup_date": "2025-05-01",
        "dropoff_date": "2025-05-03",
    }
    return {"search_id": search_id, "searched_at": searched_at, **defaults, **changes}


def booking(booking_id="B1", booked_at=NOON, **changes):
    defaults = {
        "session_id": "S1",
        "user_id": "U1",
        "partner_id": "P1",
        "pickup_date": "2025-05-01",
        "dropoff_date": "2025-05-03",
        "total_amount": "100",
        "currency": "BRL",
        "status": "confirmed",
    }
    return {"booking_id": booking_id, "booked_at": booked_at, **defaults, **changes}


def cancellation(cancellation_id="C1", cancelled_at=NOON, **changes):
    return {
        "cancellation_id": cancellation_id,
        "cancelled_at": cancelled_at,
        "booking_id": "B1",
        **changes,
    }


def exchange_rate(day, from_currency, rate, to_currency="BRL"):
    return {
        "date_day": day,
        "from_currency_code": from_currency,
        "to_currency_code": to_currency,
        "exchange_rate": rate,
    }


def make_arrow_table(table, rows):
    """Build an Arrow table from ``rows`` using the declared schema of ``table``. Missing columns are null."""
    types = SCHEMAS[table].types
    assert all(row.keys() <= types.keys() for row in rows)

    def build_column(name):
        string_values = [
            None if row.get(name) is None else str(row[name]) for row in rows
        ]
        return pa.array(string_values, pa.string()).cast(ARROW_TYPES[types[name]])

    return pa.table({name: build_column(name) for name in types})


def write_parquet_file(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def write_source_tables(folder, folders=(), **tables):
    """Write every source table to ``folder``. Omitted tables are empty, except ``raw_partners``, which gets one row.

    Tables named in ``folders`` are skipped so that the test can write their files individually.
    """
    tables.setdefault("raw_partners", [partner()])
    assert tables.keys() <= SCHEMAS.keys()
    for table in SCHEMAS.keys() - set(folders):
        write_parquet_file(
            Path(folder) / f"{table}.parquet", table, tables.get(table, [])
        )
    return str(folder)

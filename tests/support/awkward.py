"""Small synthetic source tables with a high density of edge cases.

Values are drawn from short lists at and around the business rule thresholds, so ties and boundary values
are frequent. The data also has empty months, ids that differ only in case or whitespace, and a few hot keys.
"""

import random
from datetime import date, datetime, timedelta

from rentmart.sources.schemas import SCHEMAS
from tests.support.limits import make_boundary_rows
from tests.support.rows import make_arrow_table

MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)
DAYS = (
    "2024-08-30 2024-10-01 2024-10-02 2024-10-31 2024-12-30 2024-12-31 2025-01-29 2025-01-30 2025-01-31 2025-02-28 "
    "2025-03-01 2025-03-02 2025-03-03 2025-03-09 2025-03-22 2025-03-23 2025-03-25 2025-03-26 2025-03-31 2025-04-01"
).split()
TIMES = "00:00 00:00:00.000001 02:30 08:00 08:05 08:05:00.000001 08:30 09:00:00.000001 23:59:59.999999".split()
USERS = (
    ["agency"] * 12
    + [None, None, "u", "U", "u ", "ü", ""]
    + [f"u{number}" for number in range(30)]
)
PARTNERS = ["P0"] * 4 + [f"P{number}" for number in range(8)] + ["p0"]
PLACES = [
    "são-do-vale d'ouro",
    "SÃO-DO-VALE D'OURO",
    " Lagoa ",
    "lagoa",
    "3RD st. (b2b)",
    '"a",\nB',
    "",
    "éa_éA",
]
CATEGORY_VALUES = ["SUV", "suv", "economy", None]
AMOUNT_VALUES = [
    "100",
    "100",
    "250.55",
    "999.99",
    "5000",
    "15000",
    "15000.01",
    "0.01",
    "0",
    "-5",
    None,
]

EXCHANGE_RATES = [
    ("2024-10-02", "usd", "brl", "5.1"),
    ("2024-12-31", "USD", "BRL", "5.2"),
    ("2024-12-31", "Usd", "BRL", "5.333333"),
    ("2024-12-31", "USD", "BRL", "5.2"),
    ("2025-03-02", "USD", "EUR", "0.9"),
    ("2025-03-25", "USD ", "BRL", "99"),
    ("1999-01-01", "ARS", "BRL", "0.006001"),
    ("2025-01-31", "ARS", "BRL", "-0.5"),
    ("2025-03-03", "ARS", "BRL", "0"),
    ("2025-03-23", "ARS", "BRL", "0.007"),
    ("2025-03-01", "BRL", "BRL", "2"),
]

# Most of these lines are malformed on purpose.
RATE_CSV_LINES = [
    "date_day,from_currency_code,to_currency_code,exchange_rate",
    " date_day,from_currency_code,to_currency_code,exchange_rate",
    "2024-12-31,USD,BRL,6",
    '"2024-12-31"," usd ","brl", 5.25 ',
    "2025-03-01,cad,BRL,4.000001",
    "2025-03-01,cad,BRL,4.000001",
    "2025-06-01,JPY,BRL,123456789012.123456",
    "2025-06-01,JPY,BRL,1234567890123",
    "2025-02-29,USD,BRL,5",
    "2025-3-1,USD,BRL,5",
    "2025-03-01,USD,BRL,5,1",
    "2025-03-01,USD,BRL,5.",
    "2025-03-01,USD,BRL,5.1234567",
    "2025-03-01,USD,BRL,-5",
    "2025-03-01,USD,BRL,5\n",
    "2025-03-01,USD,BRL,",
    '2025-03-01, "USD",BRL,5',
    '2025-03-01,"USD,BRL,5',
    "2025-03-01,ÜSD,BRL,5",
    "2025-03-01;USD;BRL;5",
    "\t",
    "  ",
    "",
    None,
]


class _RowGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def moment(self):
        return datetime.fromisoformat(f"{self.choice(DAYS)} {self.choice(TIMES)}")

    def some_id(self, prefix, count):
        """Return a foreign key that may have no parent row. About a third of the calls return the same hot key."""
        return f"{prefix}{self.pick(0, self.randrange(count), self.randrange(count))}"

    def rental(self):
        pickup = self.pick(date(2025, 3, 31), date(2025, 4, 1), date(2025, 6, 15))
        dropoff = self.pick(
            pickup + DAY,
            pickup + DAY,
            pickup + 9 * DAY,
            pickup + 40 * DAY,
            pickup,
            pickup - DAY,
            None,
        )
        return {
            "pickup_date": pickup,
            "dropoff_date": dropoff,
            "car_category": self.choice(CATEGORY_VALUES),
        }

    def partner(self):
        partner_id = f"P{self.randrange(7)}"
        return {
            "partner_id": partner_id,
            "partner_name": self.pick("Ágil, Cars", "ÁGIL, CARS", "Other"),
            "country": self.pick("br", "AR", None),
            "tier": self.pick("Gold", "gold", None),
            "status": (
                "Active"
                if partner_id < "P3"
                else self.pick("active", "ACTIVE", "inactive", "active ")
            ),
            "commission_rate": self.pick(
                "0.0499", "0.05", "0.10", "0.10", "0.1999", "0.20", "0.30", "0.3001"
            ),
            "created_at": datetime(2020, 1, 1),
            "updated_at": self.pick(self.moment(), self.moment(), None),
            "contact_email": self.pick("desk@example.com", None),
        }

    def session(self):
        start = self.moment()
        duration = self.pick(
            *(timedelta(seconds=s) for s in (0, 59, 600, 86_400, 86_459, 86_460)),
            -MICROSECOND,
        )
        return {
            "session_id": f"S{self.randrange(160)}",
            "user_id": self.choice(USERS),
            "started_at": start,
            "ended_at": self.pick(start + duration, start + duration, None),
            "channel": self.pick(
                "Direct", "direct", "email", "unknown", "start", "converted", None
            ),
            "device": self.pick("mobile", "MOBILE", "smart_tv"),
            "country": self.pick("BR", "br", "AR", " br"),
            "page_views": self.pick(0, 7, None),
            "utm_source": self.pick("ads", "", None),
            "utm_campaign": self.pick("x" * 1500, "", None),
            "is_bot": self.random() < 0.2,
        }

    def search(self):
        return {
            "search_id": f"Q{self.randrange(400)}",
            "session_id": self.some_id("S", 170),
            "searched_at": self.moment(),
            "pickup_location": self.pick(
                self.choice(PLACES), f"town {self.randrange(12)}"
            ),
            "dropoff_location": self.pick(self.choice(PLACES), None),
            "num_results": self.pick(0, 5, None),
            "partner_id_clicked": self.pick(
                self.choice(PARTNERS), self.choice(PARTNERS), None
            ),
            "price_shown": self.choice(AMOUNT_VALUES),
            **self.rental(),
        }

    def burst(self, session_id, count, interval):
        start = datetime(2025, 3, 30, 23, 58)
        overrides = {"session_id": session_id, "dropoff_date": None}
        return [
            self.search()
            | overrides
            | {
                "search_id": f"{session_id}-{number}",
                "searched_at": start + number * interval,
            }
            for number in range(count)
        ]

    def booking(self):
        return {
            "booking_id": f"B{self.randrange(300)}",
            "session_id": self.some_id("S", 170),
            "user_id": self.pick(
                self.choice(USERS), self.choice(USERS), f"guest{self.randrange(40)}"
            ),
            "partner_id": self.choice(PARTNERS),
            "booked_at": self.moment(),
            "pickup_location": self.pick(self.choice(PLACES), None),
            "daily_rate": self.choice(AMOUNT_VALUES),
            "total_amount": self.choice(AMOUNT_VALUES),
            "currency": self.pick("BRL", " brl", "USD", "usd ", "ARS", "CAD"),
            "status": self.pick(
                "confirmed",
                "Confirmed",
                "COMPLETED",
                "pending",
                "cancelled",
                "Cancelled",
                "no_show",
            ),
            "payment_method": self.pick("pix", None),
            **self.rental(),
        }

    def cancellation(self):
        return {
            "cancellation_id": f"C{self.randrange(200)}",
            "booking_id": self.some_id("B", 310),
            "cancelled_at": self.moment(),
            "reason": self.pick("price", "Price", "no_record", None),
            "cancelled_by": self.pick("customer", None),
            "refund_amount": self.choice(AMOUNT_VALUES),
            "refund_status": self.pick("processed", "Pending", "denied", None),
            "days_before_pickup": self.pick(-1, 0, 3, None),
        }

    def event(self):
        return {
            "event_id": self.randrange(3),
            "user_id": self.pick(1, 1, 1, 2, None),
            "ts": self.pick(self.moment(), self.moment(), self.moment(), None),
            "event_type": self.pick("purchase", "Purchase", None),
        }

    def versions(self, table, make_row, count):
        """Generate record versions. Rows sharing an id and timestamp are exact duplicates, as the source guarantees."""
        schema = SCHEMAS[table]
        rows = list(
            {
                (row[schema.id], row[schema.time]): row
                for row in (make_row() for _ in range(count))
            }.values()
        )
        rows += self.choices(rows, k=count // 10) + rows[:1] * (count // 4)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed=1):
    """Generate rows for every source table, keyed by table name."""
    generator = _RowGenerator(seed)
    tables = {"raw_partners": generator.versions("raw_partners", generator.partner, 30)}
    for entity, make_row, count in (
        ("sessions", generator.session, 260),
        ("searches", generator.search, 600),
        ("bookings", generator.booking, 450),
        ("cancellations", generator.cancellation, 260),
    ):
        tables[f"raw_{entity}"] = generator.versions(f"raw_{entity}", make_row, count)
        tables[f"next_{entity}"] = generator.versions(
            f"next_{entity}", make_row, count // 4
        )
    for number, (count, seconds) in enumerate(
        [(49, 0), (50, 0), (51, 6), (70, 5), (45, 1), (60, 0), (80, 2)] * 2
    ):
        tables["raw_searches"] += generator.burst(
            f"S{number * 13}", count, timedelta(seconds=seconds)
        )
    for table, rows in make_boundary_rows().items():
        tables[table] += make_arrow_table(table, rows).to_pylist()
    notes = ("too EXPENSIVE", "found a better price\n🙁", "  ", "", None)
    return tables | {
        "exchange_rates": [
            dict(zip(SCHEMAS["exchange_rates"].types, row)) for row in EXCHANGE_RATES
        ],
        "rate_feed_lines": [
            {"line_id": number, "line": line}
            for number, line in enumerate(RATE_CSV_LINES)
        ],
        "cancellation_notes": [
            {"cancellation_id": generator.some_id("C", 210), "note": note}
            for note in notes * 40
        ],
        "events": [generator.event() for _ in range(500)],
    }

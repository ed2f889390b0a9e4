"""Synthetic rows for the exact business rule boundaries that random data rarely hits."""

from tests.support.rows import NOON, booking, partner, search, session


def _bookings(user_id, *timestamps, **changes):
    return [
        booking(f"{user_id}/{number}", ts, user_id=user_id, **changes)
        for number, ts in enumerate(timestamps)
    ]


def _make_sessions(user_id, *timestamps):
    return [
        session(f"{user_id}/{number}", ts, user_id=user_id)
        for number, ts in enumerate(timestamps)
    ]


def make_boundary_rows():
    """Return rows keyed by source table. Each id names the boundary its rows cover."""
    search_counts = {"intensity 40": 40, "intensity 41": 41}
    return {
        "raw_partners": [partner("highest rate", commission_rate="0.30")],
        "raw_sessions": [
            *_make_sessions("back on the last day", "2025-02-15", "2025-03-31"),
            *_make_sessions("seven days back", "2025-03-24 23:59:59", "2025-03-25"),
            *(session(name) for name in [*search_counts, "click at booking time"]),
            session("newest end", ended_at="2025-04-03 12:00:00"),
        ],
        "next_sessions": [
            session("starts ten days back", "2025-03-23", ended_at="2025-03-28"),
            session(
                "ends seven days before the newest",
                "2025-03-27",
                ended_at="2025-03-27 12:00:00",
            ),
        ],
        "raw_searches": [
            *(
                search(f"{name}/{n}", session_id=name)
                for name, count in search_counts.items()
                for n in range(count)
            ),
            *(
                search(
                    f"tie {n}",
                    session_id="click at booking time",
                    partner_id_clicked="P1",
                )
                for n in range(2)
            ),
        ],
        "raw_bookings": [
            *_bookings(
                "worth 5000",
                NOON,
                total_amount="5000",
                session_id="click at booking time",
            ),
            *_bookings(
                "worth 10000, no growth",
                "2025-02-10",
                "2025-03-10",
                total_amount="5000",
            ),
            *_bookings("four in a day", *["2024-12-31"] * 4),
            *_bookings("three in a day", *["2024-12-30 23:59:59"] * 3),
            booking("baseline low", "2025-03-10", currency="EUR", total_amount="100"),
            booking("baseline high", "2025-03-10", currency="EUR", total_amount="300"),
            booking(
                "two deviations above", "2025-03-11", currency="EUR", total_amount="400"
            ),
            booking("newest", "2025-04-02 06:00:00"),
        ],
        "next_bookings": [
            booking("seven days before the newest", "2025-03-26 06:00:00")
        ],
    }

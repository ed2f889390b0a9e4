"""Exchange rate and commission history."""

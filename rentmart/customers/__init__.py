"""Customer success analytics: activity, retention, value and health of identified users."""

"""Column expressions used by the jobs: parsing, cleaning, encoding, calendars."""

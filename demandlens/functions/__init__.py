"""Column expressions shared by the operators: calendars, parsing, hashing, formatting."""

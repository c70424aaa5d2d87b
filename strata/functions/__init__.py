"""Column expressions: lenient casts, the day-first date, and event-log JSON fields."""

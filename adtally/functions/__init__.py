"""Column expressions for log fields.

All are independent of the session time zone, and none raises on malformed input in ANSI mode.
"""

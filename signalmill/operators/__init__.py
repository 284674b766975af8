"""Reusable DataFrame operators that do not depend on any job's tables or columns."""

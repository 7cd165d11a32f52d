"""Domain-agnostic Spark utilities: skew-resistant joins and scans, and scratch storage."""

"""Utilities for scalable query plans: size checks, lookups, skew-resistant ordering and lineage truncation."""

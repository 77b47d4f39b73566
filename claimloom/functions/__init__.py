"""Storage-agnostic column expressions and small DataFrame helpers."""

"""Claim business rules and general-purpose operators, implemented as DataFrame transformations."""

"""Helpers that build small test inputs and compare results. All patients, providers and codes are synthetic."""

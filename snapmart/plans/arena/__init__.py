"""Pipelines for online arena game exports: typed loads, a bucketed match view and leaderboards."""

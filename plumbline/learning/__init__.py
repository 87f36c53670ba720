"""Limits, baselines and rule items learned from historical data instead of configured manually."""

"""Multi-step workflows: running stored rules, applying quality gates and updating check results."""

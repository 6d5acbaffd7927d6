"""Star schema for budget commitments: seven dimensions, one fact table and a materialized monthly summary."""

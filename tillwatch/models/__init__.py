"""Models trained on transactions. Each aggregates the transactions into weighted cells before iterating."""

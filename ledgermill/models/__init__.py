"""Models trained on the ledger: category suggestions, forecasts and account segments."""

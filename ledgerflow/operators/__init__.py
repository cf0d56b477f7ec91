"""DataFrame-to-DataFrame analyses over the ledger."""

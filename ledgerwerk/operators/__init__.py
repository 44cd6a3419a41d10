"""DataFrame -> DataFrame transforms of the ledger warehouse."""

"""Loads and merges: settlement ledger, catalog, costs, expenses, inventory, inbound and orders."""

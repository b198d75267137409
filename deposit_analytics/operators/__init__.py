"""Reusable stages over the ledger, plan and customer tables."""

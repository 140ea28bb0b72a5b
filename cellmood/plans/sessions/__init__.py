"""Voice and data sessions: daily totals and enrichment of monthly usage."""

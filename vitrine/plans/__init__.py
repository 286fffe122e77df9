"""Domain plans: ingestion, products, consumer queries, checks and audits."""

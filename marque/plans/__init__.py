"""The jobs as DataFrame plans: cleaning, audits, normalization, brand
documents, lead queries, requests, catalog reports and snapshots."""

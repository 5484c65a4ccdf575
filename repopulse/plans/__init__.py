"""End-to-end plans: evidence collection, scoring, reports and storage of a run."""

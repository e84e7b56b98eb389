"""End-to-end batch jobs and audits."""

"""Validation, cleaning, quarantine and audits of the nine exports."""

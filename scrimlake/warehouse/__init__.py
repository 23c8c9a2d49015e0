"""The star schema and the denormalized fact table, built from staging."""

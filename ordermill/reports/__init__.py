"""Reports for the data team: merge audits, reconciliations, city metrics and sketch estimates."""

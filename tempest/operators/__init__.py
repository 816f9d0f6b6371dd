"""DataFrame -> DataFrame operators: windows, ordered scans, alerts, joins and folds."""

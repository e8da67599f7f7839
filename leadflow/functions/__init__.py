"""Column-level rules (Column -> Column): local time, labels, text cleaning."""

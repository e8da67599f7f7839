"""DataFrame -> DataFrame operators the marts and reports are built from."""

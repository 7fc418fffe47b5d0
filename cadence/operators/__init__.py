"""DataFrame -> DataFrame operators over the report catalog and its logs."""

"""DataFrame -> DataFrame operators of the availability model."""

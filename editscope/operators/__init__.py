"""DataFrame -> DataFrame operators of the edit-history model."""

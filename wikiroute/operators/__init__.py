"""DataFrame -> DataFrame operators over log events and value series."""

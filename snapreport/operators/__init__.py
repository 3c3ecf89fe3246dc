"""DataFrame operators that the report jobs are composed from."""

"""Build the modelling tables from the raw tables, with data tests and reports."""

"""Jobs: read a folder of sheet exports and request tables, run operators, return or write results."""

"""Jobs that build, update and query the data lake."""

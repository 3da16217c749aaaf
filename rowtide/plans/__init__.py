"""Jobs: the operators composed into the queries a data team runs."""

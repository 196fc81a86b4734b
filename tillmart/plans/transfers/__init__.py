"""Jobs that ingest data from the SQL databases into tables on the cluster."""

"""Jobs and reports composed from the operators: uploads, aggregation and
publication, and reports over a folder of tables."""

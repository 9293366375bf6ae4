"""Sources and sinks: named Parquet tables, the partitioned stock lake, the
central summary table and JDBC databases."""

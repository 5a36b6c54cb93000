"""Writers and maintenance of the date-partitioned output folder."""

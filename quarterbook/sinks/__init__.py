"""Writers: period partitions, run history, catalog tables, CSV and workbooks."""

"""Jobs that load and export delimited files and workbooks."""

"""Sources and sinks: download directories, workbooks, decoded tables and stored datasets."""

"""DataFrame operators: relational helpers, row changes, the versioned table
store, and file-system calls for table metadata."""

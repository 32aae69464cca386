"""Jobs that read and modify lists and document libraries."""

"""Reading tables, landing folders and text files; writing line-oriented reports."""

"""Raw tables and export files: schemas, readers, strict validation, loading and publishing."""

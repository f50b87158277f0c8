"""Pipeline stages and maintenance jobs that write to the storage layers."""

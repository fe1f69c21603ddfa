"""Data quality audits for source files, raw records, validation rules and warehouse layers."""

"""Trip validation rules and the cleaning steps that turn raw records into trusted trips."""

"""File ingestion for database exports, email feeds, ad reports and budgets."""

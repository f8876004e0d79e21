"""Reference SQL that states what some queries return, for testing them against DuckDB."""

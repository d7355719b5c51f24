"""Writers: CSV exports, warehouse tables and JDBC tables."""

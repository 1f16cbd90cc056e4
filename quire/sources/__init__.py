"""Table schemas, the layered warehouse and special sources (workbooks, JDBC)."""

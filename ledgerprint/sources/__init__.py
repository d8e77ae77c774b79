"""Sources: whole-text files of an inbox, header-line CSV extracts and JDBC tables."""

"""Jobs over uploaded files and loaded tables: parsing, change detection, search, SQL, export."""

"""Writers: named tables and staged, all-or-nothing publishing of table sets."""

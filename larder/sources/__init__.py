"""Reading the shop tables and exports, CSV files, and the table store."""

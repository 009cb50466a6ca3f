"""Reading and writing tables: bronze feeds, landed CSV files and the warehouse catalog."""

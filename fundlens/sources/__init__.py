"""Reading input tables and report files, and writing reports and tables."""

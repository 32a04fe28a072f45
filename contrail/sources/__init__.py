"""Reading and writing: Parquet tables and file streams, delivered CSV files and their
line parser, and the layer catalog (databases, table writes, partition overwrites)."""

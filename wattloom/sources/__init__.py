"""I/O utilities: text formats, tables and atomic writes."""

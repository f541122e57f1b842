"""Generic DataFrame operators, parameterised by column name and free of store-specific logic."""

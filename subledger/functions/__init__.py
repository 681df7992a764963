"""Column -> Column building blocks: parsing, cleaning and canonical mappings."""

"""Reading landed topics and tables, decoding raw records, and writing outputs."""
